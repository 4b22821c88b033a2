"""Run one corpus job on a directory of tables and write its result as Parquet."""

import os
from argparse import ArgumentParser
from collections.abc import Sequence

from genemelt.llm import jobs
from genemelt.session import ObjectStore, build_session, session_settings

JOBS = {
    job.__name__: job
    for job in (
        jobs.warc_round_trip,
        jobs.main_texts,
        jobs.compression_verdicts,
        jobs.quality_scores,
        jobs.lm_scores,
        jobs.deduplicated_lines,
        jobs.simhash_groups,
        jobs.benchmark_overlap,
        jobs.packed_sequences,
        jobs.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m genemelt.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder of the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(
        args.job, session_settings(ObjectStore.from_environment(os.environ))
    )
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
