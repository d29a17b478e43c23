"""Batch and streaming jobs that append failure forecasts to the predictions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from aislewatch import schemas
from aislewatch.channels import CHANNEL_NAMES
from aislewatch.functions.columns import global_max
from aislewatch.operators import forecast
from aislewatch.primitives.staging import materialize
from aislewatch.session import create_local_df
from aislewatch.sources.tables import append_batch, read_recent_telemetry
from aislewatch.streaming.runner import StreamRunner
from aislewatch.streaming.time_order import (
    WindowConsumer,
    Source,
    EventTimeWindow,
    follow_in_time_order,
)

LOOP_COLUMNS = ("received_ts", "ts", "run_id", "robot_id", *CHANNEL_NAMES)


def run_failure_forecast(
    spark: SparkSession,
    history_dir: str,
    predictions_dir: str,
    lookback_s: int = forecast.LOOKBACK_MS // 1000,
    now_ts: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run one batch forecast, append any results to `predictions_dir`, and return them.

    `now_ts` and `run_id` default to those of the latest stored message. If `run_id` is still null,
    all robots are forecast.
    """
    if now_ts is None or run_id is None:
        recent = read_recent_telemetry(spark, history_dir, span_ms=0)
        rows_at_max_ts = recent.filter(col("ts") == global_max(recent, "ts"))
        latest_row = rows_at_max_ts.orderBy("msg_id").select("ts", "run_id").first()
        if latest_row is None:
            return create_local_df(spark, [], schemas.TABLE_SCHEMAS["predictions"])
        now_ts = latest_row.ts if now_ts is None else now_ts
        run_id = latest_row.run_id if run_id is None else run_id

    lookback_ms = lookback_s * 1000
    telemetry = read_recent_telemetry(spark, history_dir, lookback_ms, now_ts)
    forecasts = materialize(
        forecast.forecast_failures(telemetry, now_ts, run_id, lookback_ms)
    )
    if not forecasts.isEmpty():
        forecasts.write.parquet(predictions_dir, mode="append")
    return forecasts


def start_forecast_loop(
    telemetry: Source, predictions_dir: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Forecast every active run at each 20-second tick, once all the tick's messages have arrived.

    Each window's messages are aggregated into bucket totals, which are written to state once and
    retained for the lookback period. Only ticks within the current window are computed.
    """

    def process_window(window: EventTimeWindow) -> None:
        totals = forecast.tick_totals(window.on_time)
        window.remember(
            "totals", totals.filter(col("tick") >= window.end - forecast.LOOKBACK_MS)
        )
        if (previous_totals := window.recall("totals", totals.schema)) is not None:
            totals = totals.union(previous_totals)
        forecasts = forecast.rolling_forecasts(totals, window.start, window.end)
        append_batch(forecasts, window.label, predictions_dir)

    interval = f"{forecast.TICK_MS} milliseconds"
    consumer = WindowConsumer(
        "forecast", process_window, interval, memory_ms=forecast.LOOKBACK_MS
    )
    return follow_in_time_order(telemetry, LOOP_COLUMNS, [consumer], runner)
