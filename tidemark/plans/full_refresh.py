"""Full refresh job: recompute service metrics from all logs, with no watermark or quality gate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from tidemark.operators.metrics import sort_by_volume, metrics_by_service
from tidemark.operators.schema_drift import observed_fields
from tidemark.plans.intake import take_in
from tidemark.scratch import checkpoint_to_scratch
from tidemark.sinks.tables import save_table
from tidemark.sources.json_lines import read_lines
from tidemark.sources.schemas import LOG_SCHEMA
from tidemark.sources.tables import literal_table


@dataclass(frozen=True)
class RefreshResult:
    """The input profile and the saved metrics table of a full refresh.

    ``columns`` holds the ``field``, ``field_type`` and ``null_count`` of every expected or observed
    field. Missing and mistyped values count as null; a field that is never observed has no type.
    """

    total_rows: int
    columns: DataFrame
    metrics: DataFrame

    def show(self) -> None:
        """Print the input's size, schema and null counts, then all services, busiest first."""
        print(f"{self.total_rows} records")
        for name, field_type, null_count in self.columns.orderBy(
            "field"
        ).toLocalIterator():
            print(f"  {name}: {field_type or 'missing'}, {null_count} null")
        print(*self.metrics.columns, sep="\t")
        for row in sort_by_volume(self.metrics).toLocalIterator():
            print(*row, sep="\t")


def refresh_service_metrics(
    spark: SparkSession, input_path: str, table_path: str
) -> RefreshResult:
    """Overwrite the Parquet table at ``table_path`` with the metrics of all JSON-lines input."""
    expected = literal_table(
        spark, [{"field": name} for name in LOG_SCHEMA.names], "field string"
    )
    with take_in(read_lines(spark, input_path)) as parsed:
        total_rows = parsed.batch.count()
        null_count = (total_rows - zeroifnull("filled_n")).alias("null_count")
        fields = observed_fields(parsed.summaries, weight="records").join(
            expected, "field", "full"
        )
        return RefreshResult(
            total_rows,
            columns=checkpoint_to_scratch(
                fields.select("field", "field_type", null_count)
            ),
            metrics=save_table(metrics_by_service(parsed.batch), table_path),
        )
