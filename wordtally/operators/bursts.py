"""Periods in which a word was used far more often than usual.

Each day of a word is calm or bursting. Calm days expect the word's share of all tokens, bursting
days twice that share, and each burst costs the logarithm of the number of days. The cheapest
choice over all days is found in one pass over the days that hold the word: days without it only
add what their tokens cost. A word has one number per day at most, so its row stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import token_array, utc_day
from wordtally.operators.tokenize import tokenize

# Far below any real difference in cost: of equally cheap choices, that with fewer bursting days wins.
_PER_DAY = 1e-9
_RUN = "struct<start_day: date, end_day: date, word_count: bigint, weight: double>"


def word_bursts(lines: DataFrame, time_col: str = "modified_at",
                text_col: str = "text") -> DataFrame:
    """``(word, start_day, end_day, word_count, weight)``: one row per word and burst.

    ``weight`` tells how much better the burst explains its days than calm days would. Words that
    make up half of all tokens or more are left out, and so are lines without a time.
    """
    dated = lines.where(F.col(time_col).isNotNull()).select(
        utc_day(time_col).alias("day"), F.col(text_col).alias("text"))
    tokens = F.coalesce(F.sum(F.size(token_array("text"))), F.lit(0)).alias("tokens")
    days = dated.groupBy("day").agg(tokens)
    before = F.sum("tokens").over(Window.orderBy("day")) - F.col("tokens")  # one row per day
    days = days.withColumn("before", before)
    size = days.agg(F.sum("tokens").alias("tokens"),
                    (F.datediff(F.max("day"), F.min("day")) + 1).alias("days")).first()

    per_day = tokenize(dated, keep=["day"]).groupBy("word", "day").agg(F.count(F.lit(1)).alias("n"))
    series = (per_day.join(F.broadcast(days), "day").groupBy("word")
              .agg((F.sum("n") / F.lit(size["tokens"])).alias("share"),
                   F.sort_array(F.collect_list(F.struct("day", "n", "tokens", "before"))).alias("series"))
              .where("share < 0.5")
              .withColumn("other", F.log1p(-2 * F.col("share")) - F.log1p(-F.col("share"))))
    runs = series.select("word", F.explode(_cheapest_runs(F.log(F.lit(float(size["days"] or 1))))).alias("run"))
    return runs.select("word", "run.*")


def _cheapest_runs(new_burst):
    """The bursts of one row: ``series``, and ``other``, what a bursting day gains per other token.

    ``calm`` is the best choice so far, ``held`` the best one that bursts on the latest day.
    """
    nothing = F.struct(F.lit(0.0).alias("gain"), F.array().cast(f"array<{_RUN}>").alias("runs"))
    start = F.struct(
        nothing.alias("calm"),
        F.struct(F.lit(float("-inf")).alias("gain"), F.array().cast(f"array<{_RUN}>").alias("runs"),
                 F.lit(None).cast(_RUN).alias("run")).alias("held"),
        F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("seen"))

    def step(so_far, x):
        calm, held = so_far["calm"], so_far["held"]
        own = x["n"] * F.log(F.lit(2.0)) + (x["tokens"] - x["n"]) * F.col("other")
        between = (x["before"] - so_far["seen"]) * F.col("other")
        n_days = F.coalesce(F.datediff(x["day"], so_far["day"]), F.lit(1))
        go_on = held["gain"] + between - _PER_DAY * n_days
        begin = calm["gain"] - new_burst - _PER_DAY

        def run(first, n, weight):
            return F.struct(first.alias("start_day"), x["day"].alias("end_day"),
                            n.alias("word_count"), weight.alias("weight"))

        longer = run(held["run"]["start_day"], held["run"]["word_count"] + x["n"],
                     held["run"]["weight"] + between + own)
        bursting = F.when(go_on >= begin, F.struct(
            (go_on + own).alias("gain"), held["runs"].alias("runs"), longer.alias("run"))
        ).otherwise(F.struct((begin + own).alias("gain"), calm["runs"].alias("runs"),
                             run(x["day"], x["n"], own).alias("run")))

        def choose(now):
            ended = F.struct(now["gain"].alias("gain"),
                             F.concat(now["runs"], F.array(now["run"])).alias("runs"))
            return F.struct(F.when(now["gain"] > calm["gain"], ended).otherwise(calm).alias("calm"),
                            now.alias("held"), x["day"].alias("day"),
                            (x["before"] + x["tokens"]).alias("seen"))

        return F.transform(F.array(bursting), choose)[0]  # names ``bursting``, computed once

    return F.aggregate("series", start, step, lambda end: end["calm"]["runs"])
