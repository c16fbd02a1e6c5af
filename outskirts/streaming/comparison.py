"""End-to-end streaming job that compares three frequent-item methods on the first n items of each port."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import FrequentItemParams
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.sql import with_columns, literal
from outskirts.operators.comparison import build_method_comparison, label_reported_items
from outskirts.operators.frequent import item_counts
from outskirts.sources.files import exists, publish_text
from outskirts.sources.reports import write_report
from outskirts.sources.tables import SumTable
from outskirts.sources.text import has_single_port
from outskirts.streaming.item_load import LineJob
from outskirts.streaming.samplers import PORT_KEYS, ReservoirSample, StickyCounts


class FrequentItemsComparison(LineJob):
    """Runs exact counting, reservoir sampling and sticky sampling on the same items in each micro-batch.

    `n` is either a single number or a DataFrame `(port, n)`. The batch that crosses `n` is truncated, and
    later lines are ignored. The job finishes once every port has `n` items. It can detect this only if a
    DataFrame lists the ports or the source has a single port; otherwise a new port could appear at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n: int | DataFrame,
        params: FrequentItemParams,
        strict: bool = False,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, path, strict)
        self.phi = float(params.phi)
        self.sticky = StickyCounts(spark, path, n, params, seed)
        self.reservoir = ReservoirSample(spark, path, params.phi, seed)
        self.counts = SumTable(
            spark, f"{path}/counts", ["port", "item"], "port long, item long, freq long"
        )
        self.lengths = self.sticky.lengths
        self._single_port_note = f"{path}/single-port"
        self._ports_known = isinstance(n, DataFrame) or exists(
            spark, self._single_port_note
        )
        self._sufficient = self._has_all_items()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if has_single_port(stream_df) and not self._ports_known:
            publish_text(
                self.spark,
                self._single_port_note,
                "The source of this job has one port.\n",
            )
            self._ports_known = True
        return stream_df

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.finished():
            return
        lines_df, progress_df = self._number(batch_df, batch_id)
        within_limit_df = self.lengths.attach(lines_df, spread="line_id").filter(
            "position < n"
        )
        arrivals_df = within_limit_df.filter("item IS NOT NULL").selectExpr(
            "port", "position AS seq", "item", "n"
        )
        port_totals_df = self.lengths.attach(progress_df, spread="port").selectExpr(
            "port", "least(items, n) AS n"
        )
        self._commit(
            within_limit_df,
            progress_df,
            batch_id,
            lambda: self.sticky.count(arrivals_df, batch_id),
            lambda: self.reservoir.draw(
                arrivals_df.drop("n"), port_totals_df, batch_id
            ),
            lambda: self.counts.add(item_counts(arrivals_df, PORT_KEYS), batch_id),
        )
        self._sufficient = self._has_all_items()

    def sufficient(self) -> bool:
        return self._sufficient

    def finished(self) -> bool:
        return self._ports_known and self._sufficient

    def _has_all_items(self) -> bool:
        tables = (
            self.counts,
            self.reservoir.sample,
            self.sticky.table,
            self.quarantine,
            self.progress,
        )
        committed_version = min(table.version for table in tables)
        if committed_version < 0:
            return False
        return self.lengths.reached_by(
            self._progress_before(committed_version + 1).selectExpr(
                "port", "items AS seen"
            )
        )

    def result(self) -> DataFrame:
        """Return `(port, method, item, mark, n, held)`; see `label_reported_items`. Thresholds always use the full `n`."""
        counts_df = with_columns(
            self.lengths.attach(self.counts.increments(), "item"),
            needed=f"{literal(self.phi)} * n",
        )
        comparison_df = build_method_comparison(
            counts_df, self.reservoir.sample.read(), self.sticky.table.read(), PORT_KEYS
        )
        labeled_df = self.lengths.attach(
            label_reported_items(comparison_df, PORT_KEYS), spread="item"
        )
        return labeled_df.selectExpr("port", "method", "item", "mark", "n", "held")

    def write_report(self) -> DataFrame:
        """Write the result to the `report` folder as Parquet, sorted by port, method and item."""
        return write_report(
            self.result().orderBy("port", "method", "item"), f"{self.path}/report"
        )
