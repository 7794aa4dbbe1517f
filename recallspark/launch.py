"""Start a retrieval job from the command line: ``python -m recallspark.launch JOB --data_input ... --data_output ...``.

Jobs: ``csv`` (whole export, one run), ``by-file`` (player files as a stream, one
batch each) and ``table`` (two vector tables in, one result table out).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from recallspark.plans.jobs import RetrievalRun, retrieve_csv, retrieve_table
from recallspark.session import build_session, new_workspace
from recallspark.sources.neighbor_csv import CAP_BY_BATCH, CAP_WHOLE_RUN
from recallspark.streaming.by_file import StreamRun, retrieve_by_file


def option_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recallspark.launch", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, nprobe, cap in (("csv", 10, CAP_WHOLE_RUN), ("by-file", 4, CAP_BY_BATCH), ("table", 10, None)):
        job = jobs.add_parser(name, formatter_class=argparse.ArgumentDefaultsHelpFormatter)
        kind = "table" if name == "table" else "folder"
        job.add_argument("--data_input", required=True, help=f"player {kind} and club {kind}, with a comma between them")
        job.add_argument("--data_output", required=True, help=f"{kind} that the result is appended to")
        job.add_argument("--report", help="folder for centres and faulty input; by default beside the checkpoints")
        job.add_argument("--nlist", type=int, default=100, help="cells; at most one for each valid club")
        job.add_argument("--nprobe", type=int, default=nprobe, help="cells searched for each player")
        job.add_argument("--k_vectors", type=int, default=100, help="clubs for each player")
        job.add_argument("--dim", type=int, default=64, help="coordinates of a vector")
        if cap:
            job.add_argument("--file_max_num", type=int, default=cap, help="most lines in a file")
    return parser


def launch(spark: SparkSession, arguments: Sequence[str] | None = None) -> RetrievalRun | StreamRun:
    """Run the job that the command-line options describe."""
    parser = option_parser()
    options = parser.parse_args(arguments)
    inputs = options.data_input.split(",")
    if len(inputs) != 2 or not all(inputs):
        parser.error("--data_input needs two places with a comma between them")
    report = options.report or new_workspace(spark, options.job)
    search = {"nlist": options.nlist, "nprobe": options.nprobe, "k": options.k_vectors, "dim": options.dim}
    if options.job == "table":
        return retrieve_table(spark, *inputs, options.data_output, report, **search)
    job = retrieve_csv if options.job == "csv" else retrieve_by_file
    root = dict(zip(("players", "clubs"), inputs, strict=True))
    return job(spark, root, options.data_output, report, max_rows_per_file=options.file_max_num, **search)


if __name__ == "__main__":
    session = build_session()
    launch(session)
    session.stop()
