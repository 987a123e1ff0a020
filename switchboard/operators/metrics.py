"""Answer-seizure ratios and other traffic measures.

ASR is answered seizures over all seizures (ITU-T E.411), as a fraction.
The adjusted ratio leaves out failures the network did not cause: unanswered
rows whose Q.850 release cause is a subscriber condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.timing import MICROS_PER_HOUR, utc_hour
from switchboard.operators.ordinals import with_total

# Q.850 causes that are the called party's doing: unallocated number, user busy,
# no user responding, no answer, call rejected, invalid number format.
SUBSCRIBER_CAUSES = (1, 17, 18, 19, 21, 28)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def asr_counts(excluded_cause: str, excluded=SUBSCRIBER_CAUSES) -> list[Column]:
    connect = F.col("connect")
    return [
        F.count("*").alias("seizures"),
        F.count_if(connect).alias("answered"),
        F.count_if(~connect & F.col(excluded_cause).isin(*excluded)).alias("excluded"),
    ]


def asr_ratios() -> dict[str, Column]:
    return {
        "asr": ratio(F.col("answered"), F.col("seizures")),
        "adjusted_asr": ratio(F.col("answered"), F.col("seizures") - F.col("excluded")),
    }


def windowed_asr(rows: DataFrame, party: str | list[str], cause: str, width: str = "15 minutes",
                 slide: str | None = None, ts: str = "call_ts", excluded=SUBSCRIBER_CAUSES) -> DataFrame:
    """``window_start, window_end, party..., seizures, answered, excluded, asr, adjusted_asr``.

    ``party`` is one grouping column or several.  Windows are epoch-aligned,
    so 15-minute windows fall on UTC quarter hours.  Rows with NULL time are
    in no window.  Works on batch and streaming input.
    """
    parties = [party] if isinstance(party, str) else list(party)
    window = F.window(ts, width, slide) if slide else F.window(ts, width)
    grouped = rows.where(F.col(ts).isNotNull()).groupBy(window.alias("_w"), *parties).agg(
        *asr_counts(cause, excluded))
    return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          *parties, "seizures", "answered", "excluded").withColumns(asr_ratios())


def peak_concurrency(intervals: DataFrame, party: str, start: str = "_start_us", end: str = "_end_us",
                     bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Peak number of open ``[start, end)`` intervals per party, and its earliest instant.

    A sweep line in two levels so a hot party never lands in one task: net
    deltas per instant (partially aggregated), running sums inside fixed time
    buckets, then running bucket totals over a table bounded by time span.
    """
    # Both events of an interval from one generator, so the intervals are read once.
    pair = F.array(F.struct(F.col(start).alias("_t"), F.lit(1).alias("_d")),
                   F.struct(F.col(end).alias("_t"), F.lit(-1).alias("_d")))
    events = intervals.select(party, F.explode(pair).alias("_e")).select(party, "_e._t", "_e._d")
    net = (events.groupBy(party, "_t").agg(F.sum("_d").alias("_d"))
           .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros))))
    in_bucket = Window.partitionBy(party, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    running = net.withColumn("_run", F.sum("_d").over(in_bucket))
    per_bucket = running.groupBy(party, "_b").agg(
        F.sum("_d").alias("_total"),
        F.max(F.struct(F.col("_run"), (-F.col("_t")).alias("_neg_t"))).alias("_best"))
    before = Window.partitionBy(party).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_bucket.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    candidates = placed.select(party, (F.col("_offset") + F.col("_best._run")).alias("_value"),
                               F.col("_best._neg_t").alias("_neg_t"))
    best = candidates.groupBy(party).agg(F.max(F.struct("_value", "_neg_t")).alias("_peak"))
    return best.select(party, F.col("_peak._value").cast("bigint").alias("peak_calls"),
                       F.timestamp_micros(-F.col("_peak._neg_t")).alias("peak_at"))


def hourly_asr_baseline(history: DataFrame, party: str, answered: Column, ts: str = "call_ts",
                        prior_weight: float = 50.0) -> DataFrame:
    """A party's normal ASR for each UTC hour of day: ``party, hour, baseline_asr``.

    Learned from past rows, with shrinkage so sparse cells do not swing: a
    party's all-day ratio is pulled toward the fleet's, and each hour's ratio
    toward the party's, both by ``prior_weight`` pseudo-seizures.  Every
    party seen in ``history`` gets all 24 hours (an hour it never used falls
    back to its all-day ratio).  The output is parties x 24 rows.
    """
    cells = (history.where(F.col(ts).isNotNull())
             .groupBy(party, utc_hour(ts).alias("hour"))
             .agg(F.count("*").alias("_s"), F.count_if(answered).alias("_a")))
    per_party = cells.groupBy(party).agg(F.sum("_s").alias("_ps"), F.sum("_a").alias("_pa"))
    fleet = per_party.agg(ratio(F.sum("_pa"), F.sum("_ps")).alias("_fleet"))
    k = F.lit(float(prior_weight))
    party_p = with_total(per_party, fleet, "_fleet").select(
        party, ((F.col("_pa") + k * F.col("_fleet")) / (F.col("_ps") + k)).alias("_party_p"))
    all_hours = party_p.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    # Null-safe on the party, so a NULL party is one group like any other.
    cell_side = cells.withColumnsRenamed({party: "_cp", "hour": "_ch"})
    joined = all_hours.join(cell_side, F.col(party).eqNullSafe(F.col("_cp")) & (F.col("hour") == F.col("_ch")),
                            "left")
    smoothed = ((F.coalesce(F.col("_a"), F.lit(0)) + k * F.col("_party_p"))
                / (F.coalesce(F.col("_s"), F.lit(0)) + k))
    return joined.select(party, "hour", smoothed.alias("baseline_asr"))


def binomial_tail(successes: Column, trials: Column, chance: Column) -> Column:
    """Exact probability of a count at least as far from the mean as ``successes``, on its side of it.

    The first term comes from logarithms, the others from their ratio to the one
    before.  ``chance`` is kept off 0 and 1, which no finite history proves.
    """
    row = F.struct(successes.cast("double").alias("k"), trials.cast("double").alias("n"),
                   F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6)).alias("p"))
    # Few successes are many failures, so only the upper tail has to be added up.
    upper = F.transform(F.array(row), lambda r: F.when(r.k >= r.n * r.p, r).otherwise(
        F.struct((r.n - r.k).alias("k"), r.n.alias("n"), (1 - r.p).alias("p"))))

    def total(r: Column) -> Column:
        ways = F.aggregate(F.sequence(F.lit(0), (r.n - r.k).cast("int")), F.lit(0.0),
                           lambda s, i: s + F.when(i > 0, F.log((r.k + i) / F.greatest(i, F.lit(1)))).otherwise(0.0))
        first = F.exp(ways + r.k * F.log(r.p) + (r.n - r.k) * F.log(1 - r.p))
        start = F.struct(first.alias("term"), F.lit(0.0).alias("sum"))
        return F.aggregate(F.sequence(r.k.cast("int"), r.n.cast("int")), start, lambda s, j: F.struct(
            (s.term * (r.n - j) / (j + 1) * r.p / (1 - r.p)).alias("term"), (s.sum + s.term).alias("sum")), lambda s: s.sum)

    return F.element_at(F.transform(upper, total), 1)
