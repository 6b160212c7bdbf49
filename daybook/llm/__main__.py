"""Write the report of one corpus operator as Parquet."""

import argparse

from daybook.llm import queries
from daybook.session import build_session

_REPORTS = {
    report.__name__: report
    for report in (
        queries.quality_verdicts,
        queries.exact_dedup,
        queries.jaccard_join,
        queries.line_dedup,
        queries.personal_data,
        queries.license_scan,
        queries.source_mix,
        queries.shard_layout,
        queries.bpe_round_trip,
        queries.warc_archive,
    )
}

parser = argparse.ArgumentParser(prog="python -m daybook.llm", description=__doc__)
parser.add_argument("report", choices=_REPORTS)
parser.add_argument("data", help="the folder of the tables documents, labels and pages")
parser.add_argument("out", help="a new folder for the report")
arguments = parser.parse_args()
_REPORTS[arguments.report](build_session(), arguments.data).write.parquet(arguments.out)
