"""Streaming jobs for the live map: latest 100 incidents, per-city buffers, totals and heatmap frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    window,
)

from beatwatch.functions.geo import CELL_COLUMNS
from beatwatch.functions.incidents import is_armed
from beatwatch.operators import dashboard, heat
from beatwatch.operators.dashboard import BUFFER_SIZE, REFRESH_INTERVAL
from beatwatch.operators.sketches import estimated_sources, source_sketch
from beatwatch.scratch import materialize, materialize_with_metrics
from beatwatch.sources import wire
from beatwatch.sources.increments import IncrementalTable
from beatwatch.sources.stores import Commit, Store
from beatwatch.streaming.job import StoringJob, UpsertJob
from beatwatch.streaming.watermarks import restore_wall_clock_time, with_watermark

_HEADER_SCHEMA = "total_incidents bigint, critical_alerts bigint, unique_sources bigint"
_ARRIVAL_SCHEMA = "log_time timestamp_ntz, log_partition bigint, log_offset bigint"

# Table schemas for one snapshot. The markers table is also the next refresh's initial buffer.
LAYERS = {
    "header": _HEADER_SCHEMA,
    "city_totals": "city string, city_total bigint",
    "heat_points": "latitude double, longitude double, log_partition bigint, log_offset bigint",
    "clusters": """
        zoom int, tile_x int, tile_y int, marker_count bigint, centre_latitude double,
        centre_longitude double
    """,
    "markers": f"""
        {_ARRIVAL_SCHEMA}, source_id string, time_text string, city string, latitude double,
        longitude double, crime_description string, weapon_used string, original_date string,
        city_total bigint, icon_color string, icon_name string, tooltip string, popup string
    """,
}

_BUFFER_COLUMNS = (*wire.ARRIVAL_ORDER, *wire.EVENT_COLUMNS)


def snapshot_layers(buffer: DataFrame) -> dict[str, DataFrame]:
    """Build all map :data:`LAYERS` from the incidents in ``buffer``."""
    totals = dashboard.city_totals(buffer)
    return {
        "header": dashboard.compute_summary_metrics(buffer),
        "city_totals": totals,
        "heat_points": heat.heat_points(buffer, "log_partition", "log_offset"),
        "clusters": heat.tile_pyramid(buffer),
        "markers": dashboard.build_markers(
            buffer.join(totals, "city", "left"), col("time_text")
        ),
    }


class DashboardJob(StoringJob):
    """Buffer the topic's latest incidents and publish all map layers on every refresh.

    Each snapshot is committed as one store version, so its layers become visible atomically.
    ``keep`` limits how many snapshots from this run are retained; None retains them all.
    """

    output_mode = "append"
    live_interval = REFRESH_INTERVAL

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int = BUFFER_SIZE,
        keep: int | None = 120,
    ):
        super().__init__(spark, folder)
        self.size = size
        self.keep = keep
        self.snapshots = Store(spark, f"{folder}/snapshots", LAYERS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_incidents = self._latest_objects(batch)
        if new_incidents is None:
            return
        previous_buffer = self.snapshots.latest("markers", before=batch_id).select(
            *_BUFFER_COLUMNS
        )
        buffer = dashboard.latest(
            previous_buffer.unionByName(new_incidents), wire.ARRIVAL_ORDER, self.size
        )

        # The buffer has at most ``size`` rows, so use one partition to build layers without a shuffle.
        self.snapshots.write(snapshot_layers(materialize(buffer).coalesce(1)), batch_id)
        if self.keep is not None:
            self.snapshots.retain(self.snapshots.commits()[-self.keep :])

    def result(self) -> DataFrame:
        """Return the latest snapshot's markers joined with its header metrics."""
        return self._with_header(self.snapshots.commits()[-1:]).drop("version")

    def layers(self) -> dict[str, DataFrame]:
        """Return all :data:`LAYERS` from the latest snapshot. They are empty until one exists."""
        latest_commits = self.snapshots.commits()[-1:]
        return {
            layer: self.snapshots.read(latest_commits, layer).drop("version")
            for layer in LAYERS
        }

    def history(self) -> DataFrame:
        """Return the :meth:`result` of every retained snapshot, with a ``version`` column."""
        return self._with_header(self.snapshots.commits())

    def _with_header(self, commits: list[Commit]) -> DataFrame:
        markers, header = (
            self.snapshots.read(commits, layer) for layer in ("markers", "header")
        )
        return markers.join(header, "version")

    def _latest_objects(self, batch: DataFrame) -> DataFrame | None:
        """Return the batch's latest JSON objects, or None if it has none.

        The tail of the batch nearly always contains enough objects, so it is decoded first. The
        full batch is decoded only as a fallback.
        """
        # Without the coalesce, Spark would push decoding below the limit and sort the whole batch.
        tail = dashboard.latest(batch, wire.ARRIVAL_ORDER, 2 * self.size).coalesce(1)
        for messages in (tail, batch):
            decoded = wire.decode_objects(messages).select(*_BUFFER_COLUMNS)
            latest_decoded = dashboard.latest(decoded, wire.ARRIVAL_ORDER, self.size)
            objects, metrics = materialize_with_metrics(latest_decoded, rows=count("*"))
            if metrics.rows == self.size:
                break
        return objects if metrics.rows else None


class CityDashboardJob(StoringJob):
    """Maintain header metrics over the latest incidents in each city.

    Each city's row stores its buffer, and a batch upserts only the cities it contains.
    """

    output_mode = "append"
    live_interval = REFRESH_INTERVAL

    def __init__(self, spark: SparkSession, folder: str, size: int = BUFFER_SIZE):
        super().__init__(spark, folder)
        self.size = size
        schema = f"""
            city string, {_HEADER_SCHEMA}, oldest_arrival timestamp_ntz, newest_arrival timestamp_ntz,
            buffer array<struct<{_ARRIVAL_SCHEMA}, source_id string, armed boolean>>
        """
        self.table = IncrementalTable(spark, f"{folder}/table", schema, ["city"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return wire.decode_objects(stream, ["city", "source_id", "weapon_used"]).select(
            "city", *wire.ARRIVAL_ORDER, "source_id", is_armed().alias("armed")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        incidents = self._latest(batch)
        if batch_id:
            incidents = materialize(incidents)
            affected_cities = self.table.read(before=batch_id).join(
                incidents, "city", "semi"
            )
            incidents = self._latest(
                affected_cities.select("city", inline("buffer")).union(incidents)
            )
        city_metrics = incidents.groupBy("city").agg(
            count("*").alias("total_incidents"),
            count_if("armed").alias("critical_alerts"),
            F.size(collect_set("source_id")).cast("bigint").alias("unique_sources"),
            F.min("log_time").alias("oldest_arrival"),
            F.max("log_time").alias("newest_arrival"),
            collect_list(struct(*batch.columns[1:])).alias("buffer"),
        )
        self.table.add(city_metrics, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("buffer")

    def _latest(self, incidents: DataFrame) -> DataFrame:
        return dashboard.get_latest_per_city(
            incidents, wire.ARRIVAL_ORDER, self.size
        ).drop("recency")


class RunningHeaderJob(UpsertJob):
    """Maintain cumulative header metrics using two counters and a distinct count sketch."""

    schema = f"scope string, {_HEADER_SCHEMA}"
    keys = ("scope",)
    live_interval = REFRESH_INTERVAL

    def transform(self, stream: DataFrame) -> DataFrame:
        return wire.decode_objects(stream, ["source_id", "weapon_used"]).agg(
            lit("topic").alias("scope"),
            count("*").alias("total_incidents"),
            count_if(is_armed()).alias("critical_alerts"),
            estimated_sources(source_sketch()).alias("unique_sources"),
        )

    def result(self) -> DataFrame:
        """Return a single row of metrics, all zero before the first batch."""
        metrics = self.table.read().drop("scope")
        return metrics.agg(
            *[F.max(name).alias(name) for name in metrics.columns]
        ).fillna(0)


class HeatFrameJob(UpsertJob):
    """Maintain a heatmap grid per 15-minute window, for a map with a time slider."""

    schema = """
        frame_start timestamp_ntz, cell_y int, cell_x int, event_count bigint, armed_count bigint
    """
    keys = ("frame_start", *CELL_COLUMNS)
    frame = "15 minutes"

    def transform(self, stream: DataFrame) -> DataFrame:
        events = wire.timed_events(
            stream, ["time_text", "latitude", "longitude", "weapon_used"]
        )
        frame_window = window("event_time", self.frame)
        cells = heat.cell_counts(with_watermark(events, self.delay), frame_window)
        frame_start = col("window.start").alias("frame_start")
        return restore_wall_clock_time(cells.select(frame_start, *cells.columns[1:]))
