"""Run a streaming job continuously over a landing folder of bus record files.

    python -m lampwire.streaming.run route --landing /data/landing --out /data/topics \
        --checkpoint /shared/checkpoints/route --trigger "30 seconds"

Jobs: ``route`` (every chain topic, one folder per topic), ``archive``
(documents and rejects), ``notifications`` and ``device-state``.  Without
``--trigger`` the job processes what has landed and stops (``availableNow``),
which suits scheduled runs; a restart on the same checkpoint resumes after
the last committed batch either way.
"""

from __future__ import annotations

import argparse
import os

from lampwire import schemas
from lampwire.session import build_session
from lampwire.streaming import router


def landed_records(spark, landing: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schemas.BUS_RECORDS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["route", "archive", "notifications", "device-state"])
    parser.add_argument("--landing", required=True, help="folder where bus record files land")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--trigger", default=None, help="processing-time interval, e.g. '30 seconds'")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--spread-copies", action="store_true",
                        help="route: first drop copies per input partition (sources that repeat records in bulk)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    records = landed_records(spark, args.landing, args.max_files_per_trigger)
    once = args.trigger is None
    if args.job == "route":
        q = router.route_to_topics(records, args.out, args.checkpoint, available_now=once, interval=args.trigger,
                                   spread_copies=args.spread_copies)
    elif args.job == "archive":
        q = router.archive_to_collection(records, os.path.join(args.out, "archive"),
                                         os.path.join(args.out, "rejects"), args.checkpoint,
                                         available_now=once, interval=args.trigger)
    elif args.job == "notifications":
        q = router.serve_notifications(records, args.out, args.checkpoint, available_now=once, interval=args.trigger)
    else:
        q = router.device_state_updates(records, args.out, args.checkpoint, available_now=once, interval=args.trigger)
    if not once:
        q.awaitTermination()


if __name__ == "__main__":
    main()
