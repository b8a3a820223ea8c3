"""Command-line runner: execute one named job over a data folder and write its result.

    python -m lampwire.jobs route_topics --data /data/bus --out /data/topics

Jobs whose output is a set of topics are written by topic, and several may share a folder; jobs
with an ``error`` column write good rows and rejects separately; line exports
write text; everything else writes one Parquet table.
"""

from __future__ import annotations

import argparse
import os

from lampwire import sinks
from lampwire.plans import bus, devices, edge, ops, streams
from lampwire.session import build_session

TOPIC_JOBS = {"route_topics", "route_topics_lenient", "route_by_config", "publish_scan_events", "publish_web_commands",
              "publish_merged_inputs", "forward_topic", "mirror_topics", "ingest_lines", "torch_repair_commands"}
SPLIT_JOBS = {"archive_saved_messages": "msg_id", "actuator_egress": "msg_id", "actuator_actions": "msg_id",
              "ingest_device_json": "landing_id", "bridge_ingest_scans": "landing_id",
              "bridge_ingest_once": "landing_id"}
LINE_JOBS = {"export_lines"}


def registry() -> dict:
    jobs = {}
    for module in (bus, devices, edge, ops, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return jobs


def run(spark, name: str, data: str, out: str, mode: str = "overwrite") -> None:
    df = registry()[name](spark, data)
    if name in LINE_JOBS:
        sinks.write_lines(df, out, mode=mode)
    elif name in SPLIT_JOBS:
        sinks.write_split(df, os.path.join(out, "ok"), os.path.join(out, "rejects"), mode=mode,
                          key=SPLIT_JOBS[name])
    elif name in TOPIC_JOBS:
        sinks.write_topics(df, out, mode=mode, writer=name)
    else:
        sinks.write_table(df, out, mode=mode)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding the landed tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--mode", default="overwrite",
                        help="overwrite, or append (append-only jobs then skip rows already stored)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.job, args.data, args.out, args.mode)


if __name__ == "__main__":
    main()
