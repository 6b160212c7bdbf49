"""Coin catalog transformations. Each fetch of a provider's full coin list is one snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_values import (
    json_elements,
    json_field,
    json_string,
    json_text,
)
from daybook.operators.asof import as_of_join
from daybook.operators.components import find_connected_components
from daybook.operators.keyed import first_by, join_summary
from daybook.operators.ordered import with_ordered_folds, lead_value, lag_value
from daybook.plans.feeds.quotes import flatten_quotes
from daybook.plans.feeds.validation import RUN_KEYS, get_first_usable_payloads
from daybook.session import materialize, run_concurrently

_NAME_COLUMNS = ["ticker", "coin_name"]


def catalog_snapshots(validated: DataFrame) -> DataFrame:
    """Return the first usable catalog payload per run, with its coin array in the `json` column."""
    return get_first_usable_payloads(
        validated.filter(F.col("source") == "catalog"), "json"
    ).drop("source")


def snapshot_sizes(validated: DataFrame) -> DataFrame:
    """Count the array elements in each snapshot, including invalid ones."""
    size = F.size(json_elements(F.col("json"))).cast("bigint").alias("n_coins")
    sizes = get_first_usable_payloads(
        validated.filter(F.col("source") == "catalog"), size
    )
    return sizes.select(*RUN_KEYS, "payload_id", "n_coins")


def parse_coin_catalog(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots to one row per element, with `position`, parsed fields and JSON text."""
    elements = json_elements(F.col("json"))
    element = F.col("element")
    return (
        snapshots.select("*", F.posexplode(elements).alias("position", "element"))
        .withColumns(
            {
                "coin_id": json_string(json_field(element, "$.id")),
                "ticker": json_string(json_field(element, "$.symbol")),
                "coin_name": json_string(json_field(element, "$.name")),
                "element": json_text(element),
            }
        )
        .drop("json")
    )


def listing_changes(snapshots: DataFrame) -> DataFrame:
    """Return coins `listed`, `delisted` or `renamed` since the same feed's previous snapshot."""
    change_type = (
        F.when(F.col("old").isNull(), "listed")
        .when(F.col("new").isNull(), "delisted")
        .otherwise("renamed")
    )
    changes = _diff_snapshots(snapshots).filter(~F.col("is_first"))
    return changes.select(
        *RUN_KEYS,
        "coin_id",
        change_type.alias("change"),
        F.col("old.ticker").alias("old_ticker"),
        F.col("old.coin_name").alias("old_name"),
        F.col("new.ticker").alias("new_ticker"),
        F.col("new.coin_name").alias("new_name"),
    )


def listing_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks each coin's ticker and name per feed.

    `valid_to` is the timestamp of the snapshot that ended the version, or null if it is current.
    """
    changes = materialize(
        _diff_snapshots(snapshots).select(*RUN_KEYS, "coin_id", "new")
    )
    return (
        with_ordered_folds(
            changes,
            ["feed_id", "coin_id"],
            ["run_ts"],
            valid_to=lead_value(F.col("run_ts")),
        )
        .filter(F.col("new").isNotNull())
        .select(
            "feed_id",
            "coin_id",
            F.col("run_ts").alias("valid_from"),
            "valid_to",
            "new.*",
        )
    )


def enrich_quotes_with_names(coin_inputs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Enrich each coin quote with its name from the feed's latest snapshot as of the run time."""
    coin_inputs, snapshots = run_concurrently(
        snapshots.sparkSession,
        lambda: materialize(coin_inputs),
        lambda: materialize(snapshots),
    )
    joined = as_of_join(
        coin_inputs, snapshots.select(*RUN_KEYS), ["feed_id"], "run_ts", "catalog"
    )
    quotes = flatten_quotes(joined).withColumn("catalog_ts", F.col("catalog.run_ts"))

    join_keys = ["feed_id", "catalog_ts", "symbol"]
    coins = _parse_valid_coins(snapshots).withColumnsRenamed(
        {"run_ts": "catalog_ts", "coin_id": "symbol"}
    )
    name_lookup = first_by(
        coins.select(*join_keys, "position", "coin_name"), join_keys, ["position"]
    )
    is_listed = F.col("position").isNotNull().alias("listed")
    # Force a sort-merge join: Spark can underestimate the exploded catalog's size and broadcast it.
    return quotes.join(name_lookup.hint("merge"), join_keys, "left").select(
        *RUN_KEYS, "symbol", "price_usd", "catalog_ts", is_listed, "coin_name"
    )


def identity_groups(snapshots: DataFrame) -> DataFrame:
    """Group IDs that refer to the same coin, using connected components.

    Two IDs are connected if they were ever listed, by any feed, under the same ticker and name.
    """
    aliases = materialize(
        _parse_valid_coins(snapshots).select("coin_id", *_NAME_COLUMNS).distinct()
    )
    named_coins = aliases.filter((F.col("ticker") != "") & (F.col("coin_name") != ""))
    # Link each ID to the minimum ID for its ticker and name to avoid generating all pairwise edges.
    min_ids = named_coins.groupBy(*_NAME_COLUMNS).agg(F.min("coin_id").alias("b"))
    edges = join_summary(named_coins, min_ids, _NAME_COLUMNS).select(
        F.col("coin_id").alias("a"), "b"
    )
    nodes = aliases.select(F.col("coin_id").alias("node")).distinct()
    return find_connected_components(nodes, edges).withColumnsRenamed(
        {"node": "coin_id", "group": "group_id"}
    )


def _parse_valid_coins(snapshots: DataFrame) -> DataFrame:
    return parse_coin_catalog(snapshots).filter(F.col("coin_id").isNotNull())


def _diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the `old` and `new` names of each coin that changed between consecutive snapshots.

    Each listing is emitted twice: as `new` for its own snapshot and as `old` for the next. A single
    aggregation then compares consecutive snapshots, even if one of them is empty.
    """
    snapshots = materialize(snapshots)
    run_ts = F.col("run_ts")
    timeline = with_ordered_folds(
        snapshots.select(*RUN_KEYS),
        ["feed_id"],
        ["run_ts"],
        previous_ts=lag_value(run_ts),
        next_ts=lead_value(run_ts),
    )
    diff_sides = F.array(
        F.struct(run_ts.alias("run_ts"), F.lit("new").alias("side")),
        F.struct(F.col("next_ts").alias("run_ts"), F.lit("old").alias("side")),
    )

    def get_names_for_side(side: str) -> Column:
        position = F.when(F.col("side") == side, F.col("position"))
        return F.min_by(F.struct(*_NAME_COLUMNS), position).alias(side)

    is_first_snapshot = (F.col("side") == "new") & F.col("previous_ts").isNull()
    return (
        _parse_valid_coins(snapshots.join(timeline, RUN_KEYS))
        .select(
            "feed_id",
            "coin_id",
            "position",
            "previous_ts",
            *_NAME_COLUMNS,
            F.inline(diff_sides),
        )
        .filter(run_ts.isNotNull())
        .groupBy(*RUN_KEYS, "coin_id")
        .agg(
            get_names_for_side("old"),
            get_names_for_side("new"),
            F.bool_or(is_first_snapshot).alias("is_first"),
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )
