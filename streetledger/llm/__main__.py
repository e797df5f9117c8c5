"""Run one corpus job on a data directory: `python -m streetledger.llm JOB DATA_DIR OUTPUT_DIR`."""

import argparse
import inspect

from streetledger.llm import jobs
from streetledger.runtime.session import build_session

JOBS = [
    jobs.quality_scores,
    jobs.minhash_near_dedup,
    jobs.suffix_array_dedup,
    jobs.fm_index_dedup,
    jobs.document_fingerprints,
    jobs.kd_tree_top_k,
    jobs.maxent_lm_scores,
    jobs.source_mix,
    jobs.shuffled_shards,
    jobs.cost_balanced_packing,
]

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="streetledger.llm", description="Run one corpus job."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.add_argument(
            "data_dir", help="folder with one <table>.parquet per table"
        )
        command.add_argument("output_dir", help="new folder for the job's report")
        command.set_defaults(job=job)
    options = parser.parse_args()
    options.job(build_session(), options.data_dir).write.parquet(options.output_dir)
