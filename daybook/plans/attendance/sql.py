"""Independent reference implementations of the attendance queries in DuckDB SQL."""

_STAY_MICROS = "(epoch_us(departure_time) - epoch_us(arrival_time))"
_AVG_HOURS_DIVISOR = f"nullif(count({_STAY_MICROS})::HUGEINT * 36000000, 0)"
# Round half to even: round half up, then subtract one for a tie just above an even number.
_AVG_HOURS_HUNDREDTHS = f"""((2 * abs(sum({_STAY_MICROS})) + {_AVG_HOURS_DIVISOR}) // (2 * {_AVG_HOURS_DIVISOR})
    - (2 * abs(sum({_STAY_MICROS})) % (4 * {_AVG_HOURS_DIVISOR}) = {_AVG_HOURS_DIVISOR})::INTEGER)"""

MEASURES = f"""
    count(work_date) AS total_days,
    if(count(work_date) = 0, 0, sign(sum({_STAY_MICROS})) * {_AVG_HOURS_HUNDREDTHS} / 100) AS avg_hours,
    count(*) FILTER (arrival_time::TIME <= TIME '09:00:00') AS on_time_arrivals"""

_USABLE_EVENTS = """usable_events AS (
    SELECT DISTINCT * FROM attendance_events
    WHERE person_id IS NOT NULL AND ts IS NOT NULL AND kind IN ('arrival', 'departure')
)"""

EVENT_DAYS = f"""{_USABLE_EVENTS}, event_days AS (
    SELECT person_id, ts::DATE AS work_date, min(ts) FILTER (kind = 'arrival') AS arrival_time,
           max(ts) FILTER (kind = 'departure') AS departure_time
    FROM usable_events GROUP BY ALL
)"""

_RECORDS_WITH_SITE = """sited AS (
    SELECT a.*, coalesce(site, '') AS site
    FROM intern_attendance a LEFT JOIN interns USING (person_id)
)"""

_NEXT_ID = """(SELECT coalesce(max(id), 0) FROM intern_attendance)
    + row_number() OVER (ORDER BY work_date, person_id)"""


def _scheduled_days_cte(first_date: str, last_date: str) -> str:
    return f"""scheduled AS (
        SELECT person_id, work_date, number
        FROM interns JOIN (
            SELECT day::DATE AS work_date, row_number() OVER (ORDER BY day) AS number
            FROM generate_series(DATE '{first_date}', DATE '{last_date}', INTERVAL 1 DAY) days(day)
            WHERE isodow(day) <= 5
        ) ON work_date BETWEEN start_date AND coalesce(end_date, DATE '{last_date}')
    )"""


DAILY_SUMMARIES_SQL = f"""
WITH {_scheduled_days_cte("2025-06-16", "2025-07-04")}, runs AS (
    SELECT person_id, work_date AS run_date, {_NEXT_ID} AS record_id FROM scheduled
), records AS (
    SELECT person_id, work_date, arrival_time, departure_time, true AS is_old FROM intern_attendance
    UNION ALL
    SELECT person_id, run_date, run_date + TIME '09:00:00', run_date + TIME '18:00:00', false
    FROM runs
)
SELECT person_id, run_date, record_id, {MEASURES}
FROM runs JOIN records USING (person_id)
WHERE last_day(work_date) = last_day(run_date) AND (is_old OR work_date <= run_date)
GROUP BY person_id, run_date, record_id
"""

BACKFILLED_ARRIVALS_SQL = f"""
WITH {_scheduled_days_cte("2025-01-06", "2025-07-04")}
SELECT {_NEXT_ID} AS id, person_id, work_date, work_date + TIME '09:00:00' AS arrival_time,
       NULL::TIMESTAMP AS departure_time
FROM scheduled ANTI JOIN intern_attendance USING (person_id, work_date)
"""

CLOSED_RECORDS_SQL = """
SELECT id, person_id, work_date, arrival_time,
       coalesce(closure_date + TIME '18:00:00', departure_time) AS departure_time,
       closure_id IS NOT NULL AS closed_now
FROM intern_attendance LEFT JOIN attendance_closures ON record_id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY closure_id DESC) = 1
"""

CORRECTED_RECORDS_SQL = """
SELECT id, person_id, work_date,
       if(change_id IS NULL, a.arrival_time, c.arrival_time) AS arrival_time,
       if(change_id IS NULL, a.departure_time, c.departure_time) AS departure_time, change_id
FROM intern_attendance a LEFT JOIN attendance_changes c ON record_id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
"""

MERGED_RECORDS_SQL = f"""
WITH {EVENT_DAYS}
SELECT id AS old_id, person_id, work_date, least(a.arrival_time, e.arrival_time) AS arrival_time,
       greatest(a.departure_time, e.departure_time) AS departure_time,
       CASE WHEN id IS NULL THEN 'inserted' WHEN e.person_id IS NULL THEN 'kept'
            ELSE 'matched' END AS action
FROM intern_attendance a FULL JOIN event_days e USING (person_id, work_date)
"""

MONTH_RECORDS_SQL = (
    "SELECT * FROM intern_attendance WHERE strftime(work_date, '%Y-%m') = '2025-03'"
)

MONTH_DETAIL_SQL = f"""
SELECT id, person_id, work_date, strftime(arrival_time, '%H:%M:%S.%f') AS arrival,
       strftime(departure_time, '%H:%M:%S.%f') AS departure, {_STAY_MICROS} / 3.6e9 AS hours_worked,
       coalesce(arrival_time::TIME <= TIME '09:00:00', false) AS on_time,
       rank() OVER (PARTITION BY person_id ORDER BY work_date) AS position
FROM ({MONTH_RECORDS_SQL})
"""

_REPORT_HTML = """concat_ws(chr(10),
    '<h2>Daily Attendance Report - ' || report_date || '</h2>',
    '<h3>Summary for Current Month:</h3>',
    '<ul>',
    '<li>Total Working Days: ' || total_days || '</li>',
    '<li>Average Hours Worked: ' || coalesce(avg_hours::VARCHAR, 'n/a') || ' hours</li>',
    '<li>On-time Arrivals: ' || on_time_arrivals || ' days</li>',
    '</ul>')"""

MONTH_SUMMARY_SQL = f"""
SELECT *, {_REPORT_HTML} AS html
FROM (SELECT DATE '2025-03-31' AS report_date, {MEASURES} FROM ({MONTH_RECORDS_SQL}))
"""

MONTHLY_REPORTS_SQL = f"""
WITH records AS (SELECT *, last_day(work_date) AS report_date FROM intern_attendance), grid AS (
    SELECT person_id, unnest((SELECT list(DISTINCT report_date) FROM records)) AS report_date
    FROM (SELECT person_id FROM interns UNION SELECT person_id FROM records)
)
SELECT person_id, strftime(report_date, '%Y-%m') AS month, total_days, avg_hours, on_time_arrivals,
       {_REPORT_HTML} AS html
FROM (
    SELECT person_id, report_date, {MEASURES}
    FROM grid LEFT JOIN records USING (person_id, report_date)
    WHERE report_date IS NOT NULL GROUP BY person_id, report_date)
"""

MONTH_TO_DATE_SQL = f"""
SELECT person_id, as_of AS work_date, total_days, avg_hours, on_time_arrivals
FROM (
    SELECT person_id, as_of, {MEASURES}
    FROM (SELECT DISTINCT person_id, work_date AS as_of FROM intern_attendance)
    JOIN intern_attendance USING (person_id)
    WHERE work_date BETWEEN date_trunc('month', as_of) AND as_of GROUP BY person_id, as_of)
"""

SITE_ROLLUP_SQL = f"""
WITH {_RECORDS_WITH_SITE}, records AS (
    SELECT *, strftime(work_date, '%Y-%m') AS month FROM sited WHERE work_date IS NOT NULL
), levels AS (
    SELECT 'site_month' AS level, * FROM records
    UNION ALL SELECT 'site', * REPLACE ('*' AS month) FROM records
    UNION ALL SELECT 'month', * REPLACE ('*' AS site) FROM records
    UNION ALL SELECT 'all', * REPLACE ('*' AS site, '*' AS month) FROM records
)
SELECT level, site, month, count(DISTINCT person_id) AS people, {MEASURES}
FROM levels GROUP BY level, site, month
"""

ABSENCE_SPELLS_SQL = f"""
WITH {_scheduled_days_cte("2025-01-06", "2025-06-13")}, missed AS (
    SELECT *, number - row_number() OVER (PARTITION BY person_id ORDER BY number) AS spell
    FROM scheduled ANTI JOIN intern_attendance USING (person_id, work_date)
)
SELECT person_id, min(work_date) AS first_date, max(work_date) AS last_date, count(*) AS missed_days
FROM missed GROUP BY person_id, spell
"""

LATE_STREAKS_SQL = """
WITH days AS (
    SELECT person_id, work_date,
           date_diff('microsecond', TIME '09:00:00', min(arrival_time)::TIME) AS delay
    FROM intern_attendance WHERE work_date IS NOT NULL AND arrival_time IS NOT NULL GROUP BY ALL
), streaks AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY work_date)
        - row_number() OVER (PARTITION BY person_id, delay > 0 ORDER BY work_date) AS streak
    FROM days
)
SELECT person_id, min(work_date) AS first_date, max(work_date) AS last_date, count(*) AS late_days,
       sum(delay) / 6e7 AS minutes_late
FROM streaks WHERE delay > 0 GROUP BY person_id, streak HAVING late_days >= 3
"""

TIMESHEETS_SQL = f"""
WITH days AS (
    SELECT person_id, work_date, isodow(work_date) AS day, max({_STAY_MICROS}) / 3.6e9 AS hours
    FROM intern_attendance WHERE work_date IS NOT NULL AND {_STAY_MICROS} > 0 GROUP BY ALL
)
SELECT person_id, date_trunc('week', work_date)::DATE AS week_start,
       max(hours) FILTER (day = 1) AS mon_hours, max(hours) FILTER (day = 2) AS tue_hours,
       max(hours) FILTER (day = 3) AS wed_hours, max(hours) FILTER (day = 4) AS thu_hours,
       max(hours) FILTER (day = 5) AS fri_hours, max(hours) FILTER (day = 6) AS sat_hours,
       max(hours) FILTER (day = 7) AS sun_hours,
       sum(hours) AS total_hours, greatest(sum(hours) - 45, 0) AS overtime_hours
FROM days GROUP BY person_id, week_start
"""

PEAK_OCCUPANCY_SQL = f"""
WITH {_RECORDS_WITH_SITE}, stays AS (
    SELECT *, unnest(list_distinct([arrival_time::DATE, departure_time::DATE])) AS calendar_date
    FROM sited WHERE {_STAY_MICROS} BETWEEN 1 AND 86400000000
), instants AS (
    SELECT DISTINCT site, calendar_date, greatest(arrival_time, calendar_date::TIMESTAMP) AS peak_at
    FROM stays
)
SELECT site, calendar_date, count(DISTINCT person_id) AS peak_people, peak_at
FROM instants JOIN stays USING (site, calendar_date)
WHERE arrival_time <= peak_at AND peak_at < departure_time
GROUP BY site, calendar_date, peak_at
QUALIFY row_number() OVER (PARTITION BY site, calendar_date ORDER BY peak_people DESC, peak_at) = 1
"""

RECORD_ISSUES_SQL = f"""
SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN work_date IS NULL THEN 'no_date' END,
        CASE WHEN arrival_time IS NULL THEN 'no_arrival' END,
        CASE WHEN departure_time IS NULL THEN 'open' END,
        CASE WHEN {_STAY_MICROS} < 0 THEN 'reversed' WHEN {_STAY_MICROS} > 86400000000 THEN 'too_long' END,
        CASE WHEN arrival_time::DATE <> work_date THEN 'wrong_date' END]) AS issue, person_id
    FROM intern_attendance)
WHERE issue IS NOT NULL
UNION
SELECT a.id, 'repeated_date', person_id
FROM intern_attendance a JOIN intern_attendance b USING (person_id, work_date) WHERE b.id < a.id
UNION
SELECT a.id, 'overlap', person_id
FROM intern_attendance a JOIN intern_attendance b USING (person_id)
WHERE a.id <> b.id AND a.arrival_time < a.departure_time AND b.arrival_time < b.departure_time
  AND a.arrival_time < b.departure_time AND b.arrival_time < a.departure_time
"""

PAIRED_EVENTS_SQL = f"""
WITH {_USABLE_EVENTS}, taps AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY ts, event_id) AS n
    FROM usable_events
), stays AS (
    SELECT a.event_id, d.event_id AS partner, a.person_id, a.ts AS arrival_time,
           d.ts AS departure_time
    FROM taps a JOIN taps d ON a.person_id = d.person_id AND d.n = a.n + 1
    WHERE a.kind = 'arrival' AND d.kind = 'departure' AND d.ts <= a.ts + INTERVAL 16 HOUR
)
SELECT event_id, person_id, 'paired' AS status, arrival_time, departure_time,
       {_STAY_MICROS} / 3.6e9 AS hours_worked
FROM stays
UNION ALL
SELECT event_id, person_id, if(kind = 'arrival', 'no_departure', 'no_arrival'),
       if(kind = 'arrival', ts, NULL), if(kind = 'departure', ts, NULL), NULL
FROM taps WHERE event_id NOT IN (SELECT unnest([event_id, partner]) FROM stays)
"""


def _monthly_summaries_sql(table_name: str) -> str:
    return f"""(
        SELECT person_id, strftime(work_date, '%Y-%m') AS month, {MEASURES}
        FROM {table_name} WHERE work_date IS NOT NULL GROUP BY person_id, month)"""


RESTATEMENTS_SQL = f"""
WITH closed AS ({CLOSED_RECORDS_SQL}),
     corrected AS ({CORRECTED_RECORDS_SQL.replace("intern_attendance", "closed")})
SELECT person_id, month, later.total_days, earlier.avg_hours AS old_avg_hours, later.avg_hours,
       earlier.on_time_arrivals AS old_on_time_arrivals, later.on_time_arrivals
FROM {_monthly_summaries_sql("intern_attendance")} earlier
JOIN {_monthly_summaries_sql("corrected")} later USING (person_id, month)
WHERE earlier.avg_hours IS DISTINCT FROM later.avg_hours
   OR earlier.on_time_arrivals <> later.on_time_arrivals
"""

PURGE_RECONCILIATION_SQL = """
WITH people AS (SELECT person_id FROM interns WHERE end_date < DATE '2025-07-01'),
     records AS (SELECT id FROM intern_attendance WHERE person_id IN (FROM people))
SELECT table_name, row_id, count(*) AS rows_before, count(*) FILTER (goes IS NOT TRUE) AS rows_after
FROM (
    SELECT 'interns', person_id, person_id IN (FROM people) FROM interns
    UNION ALL SELECT 'intern_attendance', id, person_id IN (FROM people) FROM intern_attendance
    UNION ALL
    SELECT 'attendance_events', event_id, person_id IN (FROM people) FROM attendance_events
    UNION ALL
    SELECT 'attendance_closures', closure_id, record_id IN (FROM records) FROM attendance_closures
    UNION ALL
    SELECT 'attendance_changes', change_id, record_id IN (FROM records) FROM attendance_changes
) every_row(table_name, row_id, goes)
GROUP BY ALL
"""
