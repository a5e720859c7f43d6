"""Sequences of job titles that many people have gone through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.session import materialize


def title_sequences(job_history: DataFrame, employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """(employee_id, titles) of everyone in ``job_history``: the titles begun on each day, in the order of the days.

    The present job of people in ``employees`` comes last. Job ids that are not in ``jobs`` are left out, so titles may be empty.
    """
    people = job_history.select("employee_id").distinct()
    begun = job_history.select("employee_id", "job_id", F.col("start_date").alias("day"))
    present = employees.join(people, "employee_id", "left_semi").select("employee_id", "job_id", F.lit("9999-12-31").cast("date").alias("day"))
    titled = begun.union(present).join(jobs.select("job_id", "job_title"), "job_id")
    days = titled.groupBy("employee_id", "day").agg(F.collect_set("job_title").alias("titles"))
    in_order = F.array_sort(F.collect_list(F.struct("day", "titles")))["titles"]
    sequences = people.join(days.groupBy("employee_id").agg(in_order.alias("titles")), "employee_id", "left")
    return sequences.select("employee_id", F.coalesce("titles", F.array().cast("array<array<string>>")).alias("titles"))


def career_paths(job_history: DataFrame, employees: DataFrame, jobs: DataFrame, one_in: int = 10_000) -> DataFrame:
    """(path, people, share) of each path that at least one in ``one_in`` people with job history follow.

    A path is two or more titles, neighbours being different. A person follows it if they began jobs with these titles in this order,
    each on a later day than the one before, whatever lay between; they count once. Spark's PrefixSpan grows the
    paths title by title and drops rare ones early, so a person's possible paths are never listed.
    """
    sequences = materialize(title_sequences(job_history, employees, jobs), "careers")
    people, longest = sequences.agg(F.count(F.lit(1)), F.max(F.size("titles"))).first()
    least = max(1, -(-people // one_in))
    # Half a person less, so that rounding cannot ask for one more.
    span = PrefixSpan(minSupport=(least - 0.5) / max(1, people), maxPatternLength=max(1, longest or 0), sequenceCol="titles")
    found = span.findFrequentSequentialPatterns(sequences)
    single = found.where("forall(sequence, titles -> size(titles) = 1)").select(F.flatten("sequence").alias("path"), F.col("freq").alias("people"))
    changing = F.expr("size(path) > 1 and forall(sequence(1, size(path) - 1), i -> path[i] <> path[i - 1])")
    return single.where(changing).withColumn("share", F.col("people") / F.lit(people))
