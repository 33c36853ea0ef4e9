"""Command line: run one job over a data folder and write its result.

    spark-submit --py-files seqalert.zip -m seqalert JOB DATA_DIR OUTPUT [--format parquet]
    python -m seqalert amino_acid_report_of_files FASTA OUTPUT --codon-table FILE
    python -m seqalert --list

The job's result is written to OUTPUT (refusing to overwrite); jobs that
also write files of their own (reports, per-frame outputs, stream sinks)
write those below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from seqalert.plans import codon_tables, genomes, log_files, sequences, syslog, text_files
from seqalert.runtime import build_session
from seqalert.streaming import alerts, hosts, landing, lost
from seqalert.streaming import sequences as sequence_streams

MODULES = [sequences, genomes, codon_tables, syslog, log_files, alerts, hosts, landing, lost, sequence_streams]


def _jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes a session and a data folder first."""
    return {name: job for module in MODULES for name, job in vars(module).items()
            if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]}


JOBS = _jobs()

# These read text files by path and write their own output.
SEQUENCE_FILE_JOBS = {
    "amino_acid_report_of_files": text_files.amino_acid_report_of_files,
    "amino_acid_counts_of_files": text_files.amino_acid_counts_of_files,
    "amino_acid_reports_of_files": text_files.amino_acid_reports_of_files,
}
LOG_FOLDER_JOBS = {"syslog_alerts_of_folder": text_files.syslog_alerts_of_folder}


def main(argv: list[str] | None = None) -> int:
    every_job = JOBS | SEQUENCE_FILE_JOBS | LOG_FOLDER_JOBS
    parser = argparse.ArgumentParser(prog="seqalert", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(every_job))
    parser.add_argument("data_dir", nargs="?", help="the tables' folder, or the text files to read")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--codon-table", help="codon table file, for jobs over sequence files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(every_job):
            doc = (every_job[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.data_dir and args.output):
        parser.error("JOB needs DATA_DIR and OUTPUT")
    if args.job in SEQUENCE_FILE_JOBS and not args.codon_table:
        parser.error(f"{args.job} needs --codon-table")
    spark = build_session(f"seqalert-{args.job}")
    if args.job in SEQUENCE_FILE_JOBS:
        SEQUENCE_FILE_JOBS[args.job](spark, args.data_dir, args.output, args.codon_table)
        return 0
    if args.job in LOG_FOLDER_JOBS:
        LOG_FOLDER_JOBS[args.job](spark, args.data_dir, args.output)
        return 0
    result = JOBS[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
