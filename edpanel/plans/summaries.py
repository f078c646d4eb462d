"""A store that keeps small summaries up to date as facts are added.

Two tables grow with each load, so cohorts and monthly totals needn't read all facts again:

* month bits: for each organisation and block of 64 months, one bit per month reported and one
  per month with long waits.  Loads are merged with a bitwise or, so adding one twice changes nothing;
* month totals: the nation's figures, worked out again only for months that a load touches.

Summaries are written before the facts.  A load that stops in between is
completed by loading the same lines again, which gives the same summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edpanel.functions.measures import attendances, emergency_total
from edpanel.functions.periods import EPOCH_PERIOD, add_months_to_period, month_index
from edpanel.plans.refresh import REFRESH_STORE_SQL
from edpanel.schema import ENTITY, LONG_WAIT, PERIOD
from edpanel.session import new_work_dir
from edpanel.sources.store import PanelStore

BLOCK_MONTHS = 64
MONTH_BITS = f"{ENTITY} string, block int, reported bigint, positive bigint"
MONTH_TOTALS = f"organisations bigint, attendances bigint, emergency_total bigint, long_waits bigint, {PERIOD} string"


def month_bits(facts: DataFrame) -> DataFrame:
    """(OrgCode, block, reported, positive): the months of each organisation's rows as bits."""
    month = month_index(PERIOD)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(month, F.lit(BLOCK_MONTHS)))
    return (facts.groupBy(ENTITY, F.floor(month / BLOCK_MONTHS).cast("int").alias("block"))
            .agg(F.bit_or(bit).alias("reported"),
                 F.bit_or(F.when(F.col(LONG_WAIT) > 0, bit).otherwise(F.lit(0).cast("bigint"))).alias("positive")))


def month_totals(facts: DataFrame) -> DataFrame:
    """Organisations, attendances, emergency admissions and long waits of each month; null measures count as 0."""
    return facts.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("organisations"), F.sum(attendances()).alias("attendances"),
        F.sum(emergency_total()).alias("emergency_total"), F.coalesce(F.sum(LONG_WAIT), F.lit(0)).alias("long_waits"))


class SummaryStore(PanelStore):
    """A store whose month bits and month totals follow every load."""

    @property
    def bits_path(self) -> str:
        return f"{self.root}/month_bits"

    @property
    def totals_path(self) -> str:
        return f"{self.root}/month_totals"

    def create(self, spark: SparkSession) -> SummaryStore:
        super().create(spark)
        spark.createDataFrame([], MONTH_BITS).write.mode("ignore").parquet(self.bits_path)
        spark.createDataFrame([], MONTH_TOTALS).write.mode("ignore").partitionBy(PERIOD).parquet(self.totals_path)
        return self

    def month_bits(self, spark: SparkSession) -> DataFrame:
        """One row per organisation and block of months, over all loads."""
        return (spark.read.schema(MONTH_BITS).parquet(self.bits_path).groupBy(ENTITY, "block")
                .agg(F.bit_or("reported").alias("reported"), F.bit_or("positive").alias("positive")))

    def month_totals(self, spark: SparkSession) -> DataFrame:
        totals = spark.read.schema(MONTH_TOTALS).parquet(self.totals_path)
        return totals.select(PERIOD, "organisations", "attendances", "emergency_total", "long_waits")

    def _summarise(self, added: DataFrame, touched: DataFrame) -> None:
        month_bits(added).write.mode("append").parquet(self.bits_path)
        (month_totals(touched).repartition(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(self.totals_path))

    def append_facts(self, rows: DataFrame) -> None:
        """Add facts that the store lacks, and what they change in the summaries."""
        spark = rows.sparkSession
        path = new_work_dir(spark, "added-facts")
        rows.write.parquet(path)
        added = spark.read.schema(rows.schema).parquet(path)
        # As many as a load has months.
        months = [r[0] for r in added.select(PERIOD).distinct().collect()]
        if months:
            stored = self.facts(spark).where(F.col(PERIOD).isin(months))
            self._summarise(added, stored.unionByName(added.select(stored.columns)))
            super().append_facts(added)

    def seed(self, organisations: DataFrame, facts: DataFrame) -> SummaryStore:
        """Start an empty store from existing tables."""
        self.create(facts.sparkSession)
        super().seed(organisations, facts)
        stored = self.facts(facts.sparkSession)
        self._summarise(stored, stored)
        return self


def _months_between(block: Column, first: Column, last: Column) -> Column:
    """The bits of a block's months from month `first` to month `last`, both included."""
    ones = F.lit(-1).cast("bigint")
    start = F.greatest(first - block * BLOCK_MONTHS, F.lit(0))
    unused = F.greatest(F.lit(BLOCK_MONTHS - 1) - (last - block * BLOCK_MONTHS), F.lit(0))
    return (F.call_function("shiftleft", ones, start)
            .bitwiseAND(F.call_function("shiftrightunsigned", ones, unused)))


def _bit_months(block: Column, bits: Column) -> Column:
    """The month indexes of the bits that are set."""
    places = F.sequence(F.lit(0), F.lit(BLOCK_MONTHS - 1))
    return F.transform(F.filter(places, lambda i: F.call_function("getbit", bits, i) == 1), lambda i: block * BLOCK_MONTHS + i)


def cohorts_from_bits(bits: DataFrame) -> DataFrame:
    """Each organisation's months, months with long waits, and whether it is in the two every-month cohorts.

    Its bits are a part of all organisations' bits, so it has every month if it has as many.
    """
    def months(column: str) -> Column:
        return F.sum(F.bit_count(column).cast("bigint"))

    blocks = bits.groupBy("block").agg(F.bit_or("reported").alias("reported"), F.bit_or("positive").alias("positive"))
    periods, positive = (blocks.agg(months(c)).scalar() for c in ("reported", "positive"))
    return (bits.groupBy(ENTITY).agg(months("reported").alias("periods"), months("positive").alias("positive_periods"))
            .withColumn("complete", F.col("periods") == periods)
            .withColumn("always_positive", (F.col("positive_periods") == positive) & (F.col("positive_periods") > 0)))


def gaps_from_bits(bits: DataFrame) -> DataFrame:
    """(OrgCode, Period): months that others reported and an organisation skipped between its first and last."""
    months = _bit_months(F.col("block"), F.col("reported"))
    spans = bits.groupBy(ENTITY).agg(F.min(F.array_min(months)).alias("first"), F.max(F.array_max(months)).alias("last"))
    block_of = {end: F.floor(F.col(end) / BLOCK_MONTHS).cast("int") for end in ("first", "last")}
    wanted = spans.withColumn("block", F.explode(F.sequence(block_of["first"], block_of["last"])))
    anyone = bits.groupBy("block").agg(F.bit_or("reported").alias("anyone"))
    skipped = (F.col("anyone").bitwiseAND(F.bitwise_not(F.coalesce("reported", F.lit(0).cast("bigint"))))
               .bitwiseAND(_months_between(F.col("block"), F.col("first"), F.col("last"))))
    return (wanted.join(anyone, "block").join(bits.select(ENTITY, "block", "reported"), [ENTITY, "block"], "left")
            .select(ENTITY, F.explode(_bit_months(F.col("block"), skipped)).alias("month"))
            .select(ENTITY, add_months_to_period(F.lit(EPOCH_PERIOD), F.col("month")).alias(PERIOD)))


# Reference SQL for DuckDB over tables named like the sources.

REFRESHED_COHORTS_SQL = f"""
WITH facts AS ({REFRESH_STORE_SQL}),
per_org AS (SELECT OrgCode, count(DISTINCT Period) AS periods,
                   count(DISTINCT Period) FILTER (WHERE Twelveplus > 0) AS positive_periods
            FROM facts GROUP BY OrgCode)
SELECT OrgCode, periods, positive_periods,
       periods = (SELECT count(DISTINCT Period) FROM facts) AS complete,
       positive_periods > 0 AND positive_periods =
           (SELECT count(DISTINCT Period) FROM facts WHERE Twelveplus > 0) AS always_positive
FROM per_org
"""

REFRESHED_MONTH_TOTALS_SQL = f"""
WITH facts AS ({REFRESH_STORE_SQL})
SELECT Period, count(*) AS organisations,
       CAST(sum(coalesce(AttType1, 0) + coalesce(AttType2, 0) + coalesce(AttOther, 0)) AS BIGINT) AS attendances,
       CAST(sum(coalesce(EmergencyType1, 0) + coalesce(EmergencyType2, 0) + coalesce(EmergencyOther, 0)) AS BIGINT)
           AS emergency_total,
       CAST(coalesce(sum(Twelveplus), 0) AS BIGINT) AS long_waits
FROM facts GROUP BY Period
"""
