"""Command-line interface for the streaming jobs, backfills and late-data repairs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import QUARTER_HOURS, SlidingWindow
from curbflow.operators import backfills, merges
from curbflow.operators.lateness import DEFAULT_ALLOWANCE, allowance_us
from curbflow.operators.places import placed_events, validate_threshold
from curbflow.session import build_session
from curbflow.sources.datasets import TABLE_SCHEMAS
from curbflow.sources.feeds import FORMATS, Feed
from curbflow.sources.sinks import ConsoleSink, Sink
from curbflow.sources.tables import Table
from curbflow.sources.topics import FolderTopic, KafkaTopic, Topic
from curbflow.streaming.alerts import alert_job, arrival_alert_job
from curbflow.streaming.ingest import cleansing_job, quarantine_lines, relay_job
from curbflow.streaming.job import Job
from curbflow.streaming.places import popular_places_job
from curbflow.streaming.trips import arrival_speed_job, speed_job, trip_job

_MODES = {"live": Job.run, "catch-up": Job.catch_up, "drain": Job.drain}


class Commands:
    """CLI subcommands. Each public method is a command, and its docstring is the help text."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self._spark = spark
        self._options = options
        self._grid = Grid(*options.bounds, cell_size=options.cell_size)
        self._window = SlidingWindow(options.window, options.slide)
        allowance_us(options.lateness)
        if options.threshold is not None:
            validate_threshold(options.threshold)
        if options.by_arrival and options.max_age is not None:
            raise ValueError(
                "--max-age needs event order, so it cannot go with --by-arrival"
            )

    def cleanse(self) -> None:
        """Publish the ride events that start and end in the city to a topic."""
        checkpoint = self._options.checkpoint
        quarantine = self._quarantine("rides")
        job = cleansing_job(
            self._feed("rides"), self._topic(), checkpoint, quarantine, self._grid
        )
        self._run(job)

    def relay(self) -> None:
        """Forward the messages of in-city rides to a second topic as complete records."""
        options = self._options
        if options.topic.rstrip("/") == options.to_topic.rstrip("/"):
            raise ValueError("--topic and --to-topic must differ")
        messages = self._topic().subscribe()
        target = self._topic(options.to_topic)
        quarantine = self._quarantine("messages")
        self._run(
            relay_job(messages, target, options.checkpoint, quarantine, self._grid)
        )

    def speeds(self) -> None:
        """Pair the ride events of a topic and emit each trip's average speed."""
        options = self._options
        messages = self._topic().subscribe()
        common_args = (
            messages,
            self._sink(),
            options.checkpoint,
            self._quarantine("messages"),
        )
        if options.by_arrival:
            self._run(arrival_speed_job(*common_args))
        else:
            self._run(speed_job(*common_args, options.lateness, options.max_age))

    def trips(self) -> None:
        """Pair the ride events inside the city and add each trip to the trip table."""
        options = self._options
        rides = self._feed("rides").stream()
        settings = self._grid, options.lateness, options.max_age
        self._run(trip_job(rides, self._sink(), options.checkpoint, *settings), "rides")

    def popular_places(self) -> None:
        """Emit the cells whose departures or arrivals exceed the threshold in each sliding window."""
        job = popular_places_job(
            self._feed("rides").stream(),
            self._sink(),
            self._options.checkpoint,
            self._options.threshold,
            self._grid,
            self._window,
            self._options.lateness,
        )
        self._run(job, "rides")

    def alerts(self) -> None:
        """Emit alerts for ongoing rides whose route crosses a cell with an active accident."""
        options = self._options
        streams = self._feed("rides").stream(), self._feed("accidents").stream()
        common_args = *streams, self._sink(), options.checkpoint
        if options.by_arrival:
            job = arrival_alert_job(*common_args, self._grid)
        else:
            job = alert_job(*common_args, options.max_age, self._grid, options.lateness)
        self._run(job, "rides", "accidents")

    def backfill_cleansing(self) -> None:
        """Split stored ride events into a cleansed table and a rejects table."""
        rejects = Table(self._spark, self._options.rejects)
        backfills.backfill_cleansing(
            self._history("rides"), self._table(), rejects, self._grid
        )

    def backfill_trips(self) -> None:
        """Rebuild the trip table from stored ride events."""
        rides = self._history("rides")
        backfills.backfill_trips(
            rides, self._table(), self._grid, self._options.max_age
        )

    def backfill_places(self) -> None:
        """Rebuild the popular-places table from stored ride events."""
        rides = self._history("rides")
        threshold = self._options.threshold
        backfills.backfill_popular_places(
            rides, self._table(), threshold, self._grid, self._window
        )

    def backfill_alerts(self) -> None:
        """Rebuild the alert table from stored ride and accident events."""
        rides = self._history("rides")
        accidents = self._history("accidents")
        settings = self._grid, self._options.max_age
        backfills.backfill_alerts(rides, accidents, self._table(), *settings)

    def repair_speeds(self) -> None:
        """Correct the speed table with its streaming job's late events."""
        late_events, horizon = self._left_behind()
        if late_events is not None:
            settings = self._options.max_age, horizon
            merges.repair_speeds(
                self._table(), self._topic().read(), late_events, *settings
            )

    def repair_trips(self) -> None:
        """Correct the trip table with its streaming job's late events."""
        late_events, horizon = self._left_behind()
        if late_events is not None:
            settings = self._grid, self._options.max_age, horizon
            merges.repair_trips(
                self._table(), self._history("rides"), late_events, *settings
            )

    def repair_places(self) -> None:
        """Correct the popular-places table with the events that came too late for its live job."""
        late_events, horizon = self._left_behind()
        if late_events is not None:
            cell_events = placed_events(self._history("rides"), self._grid)
            settings = self._options.threshold, self._window, self._grid, horizon
            merges.repair_popular_places(
                self._table(), cell_events, late_events, *settings
            )

    def repair_alerts(self) -> None:
        """Correct the alert table with its streaming job's late events."""
        late_events, horizon = self._left_behind()
        if late_events is not None:
            rides = self._history("rides")
            accidents = self._history("accidents")
            settings = self._grid, self._options.max_age, horizon
            merges.repair_alerts(
                self._table(), rides, late_events, accidents, late_events, *settings
            )

    def _left_behind(self) -> tuple[DataFrame | None, int]:
        """Return the checkpointed job's late events, if any, and its processing horizon."""
        job = Job(self._spark, self._options.checkpoint)
        if not job.folder.exists():
            raise FileNotFoundError(f"there is no checkpoint at {job.folder.path}")
        return job.late_events.read_before(None), job.horizon

    def _run(self, job: Job, *streamed_feeds: str) -> None:
        if self._options.format == "text" and self._options.quarantine:
            for name in streamed_feeds:
                quarantine_lines(job, name, self._feed(name), self._quarantine(name))
        _MODES[self._options.mode](job)

    def _feed(self, name: str) -> Feed:
        options = self._options
        path = getattr(options, name)
        return Feed(
            self._spark, path, TABLE_SCHEMAS[name], options.format, options.batch_size
        )

    def _history(self, name: str) -> DataFrame:
        return self._feed(name).read(self._quarantine(name))

    def _topic(self, name: str | None = None) -> Topic:
        options = self._options
        name = options.topic if name is None else name
        if options.brokers is None:
            return FolderTopic(self._spark, name, options.batch_size)
        return KafkaTopic(
            self._spark,
            options.brokers,
            name,
            options.group,
            options.offsets,
            options.batch_size,
        )

    def _table(self) -> Table:
        return Table(self._spark, self._options.output)

    def _sink(self) -> Sink:
        return ConsoleSink() if self._options.output == "-" else self._table()

    def _quarantine(self, name: str) -> Table | None:
        folder = self._options.quarantine
        return Table(self._spark, f"{folder}/{name}") if folder else None


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


_OPTIONS = {
    "rides": dict(metavar="PATH", help="folder of ride event files"),
    "accidents": dict(metavar="PATH", help="folder of accident event files"),
    "format": dict(
        choices=FORMATS, default="parquet", help="format of the event files"
    ),
    "topic": dict(
        help="Kafka topic with --brokers, otherwise a folder that stands in for one"
    ),
    "to-topic": dict(help="the topic to write to, of the same kind"),
    "brokers": dict(metavar="HOST:PORT,...", help="Kafka bootstrap servers"),
    "group": dict(help="Kafka consumer group, used exactly as given"),
    "offsets": dict(
        choices=("earliest", "latest"), default="earliest", help="where to begin"
    ),
    "output": dict(
        metavar="PATH", help="result table; with -, a live job prints instead"
    ),
    "rejects": dict(metavar="PATH", help="table of rejected events"),
    "quarantine": dict(
        metavar="PATH", help="folder for malformed rows, one table per input"
    ),
    "checkpoint": dict(
        metavar="PATH", help="shared folder from which this job resumes"
    ),
    "mode": dict(
        choices=_MODES,
        default="live",
        help="keep running, stop when caught up, or treat the input as ended and flush",
    ),
    "batch-size": dict(
        type=int, metavar="N", help="most files or Kafka offsets per micro-batch"
    ),
    "lateness": dict(
        type=minutes,
        default=DEFAULT_ALLOWANCE,
        metavar="MINUTES",
        help="wait for stragglers",
    ),
    "by-arrival": dict(
        action="store_true", help="pair in order of arrival, without waiting"
    ),
    "max-age": dict(
        type=minutes, metavar="MINUTES", help="forget rides and accidents this old"
    ),
    "threshold": dict(
        type=int, metavar="N", help="report places with more events than this"
    ),
    "window": dict(
        type=minutes, default=QUARTER_HOURS.length, metavar="MINUTES", help="length"
    ),
    "slide": dict(
        type=minutes, default=QUARTER_HOURS.slide, metavar="MINUTES", help="window step"
    ),
    "bounds": dict(
        type=float,
        nargs=4,
        default=(CITY.west, CITY.south, CITY.east, CITY.north),
        metavar=("WEST", "SOUTH", "EAST", "NORTH"),
        help="the city in degrees",
    ),
    "cell-size": dict(
        type=int, default=CITY.cell_size, metavar="N", help="in microdegrees"
    ),
}

_FILE_OPTIONS = "format bounds cell-size"
_STREAMING_OPTIONS = "mode batch-size"
_ORDERED_STREAM_OPTIONS = f"quarantine lateness {_STREAMING_OPTIONS}"
_KAFKA_OPTIONS = "brokers group offsets"

# Each entry is (command, required flags, optional flags).
_COMMANDS: list[tuple[Callable[[Commands], None], str, str]] = [
    (
        Commands.cleanse,
        "rides topic checkpoint",
        f"brokers quarantine {_FILE_OPTIONS} {_STREAMING_OPTIONS}",
    ),
    (
        Commands.relay,
        "topic to-topic checkpoint",
        f"quarantine bounds {_KAFKA_OPTIONS} {_STREAMING_OPTIONS}",
    ),
    (
        Commands.speeds,
        "topic output checkpoint",
        f"by-arrival max-age {_KAFKA_OPTIONS} {_ORDERED_STREAM_OPTIONS}",
    ),
    (
        Commands.trips,
        "rides output checkpoint",
        f"max-age {_FILE_OPTIONS} {_ORDERED_STREAM_OPTIONS}",
    ),
    (
        Commands.popular_places,
        "rides threshold output checkpoint",
        f"window slide {_FILE_OPTIONS} {_ORDERED_STREAM_OPTIONS}",
    ),
    (
        Commands.alerts,
        "rides accidents output checkpoint",
        f"by-arrival max-age {_FILE_OPTIONS} {_ORDERED_STREAM_OPTIONS}",
    ),
    (
        Commands.backfill_cleansing,
        "rides output rejects",
        f"quarantine {_FILE_OPTIONS}",
    ),
    (Commands.backfill_trips, "rides output", f"quarantine max-age {_FILE_OPTIONS}"),
    (
        Commands.backfill_places,
        "rides threshold output",
        f"quarantine window slide {_FILE_OPTIONS}",
    ),
    (
        Commands.backfill_alerts,
        "rides accidents output",
        f"quarantine max-age {_FILE_OPTIONS}",
    ),
    (Commands.repair_speeds, "topic output checkpoint", "brokers max-age"),
    (Commands.repair_trips, "rides output checkpoint", f"max-age {_FILE_OPTIONS}"),
    (
        Commands.repair_places,
        "rides threshold output checkpoint",
        f"window slide {_FILE_OPTIONS}",
    ),
    (
        Commands.repair_alerts,
        "rides accidents output checkpoint",
        f"max-age {_FILE_OPTIONS}",
    ),
]


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(
        prog="curbflow", description="Taxi ride analytics on Spark."
    )
    parser.set_defaults(
        **{
            name.replace("-", "_"): spec.get("default")
            for name, spec in _OPTIONS.items()
        }
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, required, optional in _COMMANDS:
        name, help_text = command.__name__.replace("_", "-"), command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default `sys.argv[1:]`) and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"curbflow {options.command.__name__}"
    )
    try:
        options.command(Commands(spark, options))
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
