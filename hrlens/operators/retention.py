"""How long people stay: survival estimates that also count those who have not left yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.functions.dates import DEFAULT_AS_OF, as_date
from hrlens.operators.people import countable_people

#: Four years have this many days, so service in years is 4 * days / 1461.
FOUR_YEARS = 1461


def retention_curve(lines: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per job and year of service: people observed that long, people who left by then, and the estimated share who stay.

    The share is the Kaplan-Meier estimate: for every length of service with which someone left, it is multiplied by the part
    of those with at least that service who did not leave then. People are counted per job and day of service first, which leaves
    a few thousand rows a job at most; all running values are taken over those.
    """
    day = as_date(as_of)
    gone = F.coalesce(F.col("exit_date") <= day, F.lit(False))
    people = countable_people(lines).where(F.col("hire_date") <= day).select(
        "job_id", gone.alias("gone"), F.datediff(F.when(gone, F.col("exit_date")).otherwise(day), "hire_date").alias("days")
    )
    per_day = people.groupBy("job_id", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("gone").alias("gone"))
    longest_first = Window.partitionBy("job_id").orderBy(F.desc("days"))
    per_day = per_day.withColumn("stayed", 1 - F.col("gone") / F.sum("n").over(longest_first))

    def entry(year: str, gone: str = "0L", stayed: str = "1D", seen: str = "0L") -> str:
        return f"named_struct('year', {year}, 'gone', {gone}, 'stayed', {stayed}, 'seen', {seen})"

    # Those who leave count from the year that their service does not exceed; everybody is seen for their full years. Year 1 is always there.
    left = entry(f"greatest(1L, bigint(ceil(4 * days / {FOUR_YEARS})))", "gone", "stayed")
    seen = entry(f"bigint(4 * days div {FOUR_YEARS})", seen="n")
    entries = per_day.select("job_id", F.expr(f"inline(array({left}, {seen}, {entry('1L')}))"))
    per_year = entries.groupBy("job_id", "year").agg(F.sum("gone").alias("gone"), F.product("stayed").alias("stayed"), F.sum("seen").alias("seen"))
    in_order, backwards = (Window.partitionBy("job_id").orderBy(order) for order in (F.asc("year"), F.desc("year")))
    running = per_year.select(
        "job_id",
        "year",
        "seen",
        F.coalesce(F.lead("year").over(in_order), F.col("year") + 1).alias("next"),
        F.sum("seen").over(backwards).alias("observed"),
        F.sum("gone").over(in_order).alias("leavers"),
        F.product("stayed").over(in_order).alias("retention"),
    )
    # A row also stands for the years up to the next one, in which nobody left or was seen last.
    filled = running.select("*", F.expr("posexplode(sequence(year, next - 1)) as (later, each_year)"))
    observed = F.when(F.col("later") == 0, F.col("observed")).otherwise(F.col("observed") - F.col("seen"))
    filled = filled.select("job_id", F.col("each_year").alias("year"), observed.alias("observed"), "leavers", "retention")
    return filled.where("year > 0 and observed > 0")
