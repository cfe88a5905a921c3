"""Names that look like typing errors of others, and uploads matched to their nearest reports.

Both questions compare rows that are alike, not equal. They are put as joins on equal keys,
of which each row has a few, so no pairs of a company's rows are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import strip_whitespace
from eventmart.operators.shapes import join_groups
from eventmart.sources.workspace import checkpointed

#: Shorter names have too many others within one typing error.
LEAST_CHARACTERS = 5


def folded(name: Column | str) -> Column:
    """A name without outer white space, in lower case."""
    return F.lower(strip_whitespace(name))


def _shortened(names: DataFrame) -> DataFrame:
    """Each name whole, as ``place`` 0, and without the character at each ``place``, which is its ``letter``.

    Checksums stand for the texts, two of them, for a name has as many texts as characters.
    """
    company, place = F.col("company"), F.col("place")
    left = F.concat(F.substring(company, F.lit(1), place - 1), F.substring(company, place + 1, F.char_length(company)))
    return (names.select("rank", "company", F.explode(F.sequence(F.lit(0), F.char_length(company))).alias("place"))
            .select(F.xxhash64(left).alias("key"), F.hash(left).alias("check"), "rank", "place",
                    F.when(place > 0, F.substring(company, place, F.lit(1))).otherwise("").alias("letter")))


def misspelt_companies(events: DataFrame) -> DataFrame:
    """Company names one typing error away from a more frequent one, with the most frequent such name.

    Names are compared without outer white space and case. A typing error adds, removes or replaces one
    character or swaps two neighbours; both names have five characters or more. Names rank by their
    events, of equals the first in code-point order; ``usual_company`` may itself be listed.

    Two such names leave the same text when one character is taken out: a replaced one at the same
    place in both, swapped ones next to each other, an added one only in the longer name.
    """
    names = events.where("company is not null").groupBy(folded("company").alias("company")).agg(
        F.count(F.lit(1)).alias("layoff_events"), F.sum("total_laid_off").alias("total_laid_off"))
    # Stored, so that a name keeps its number; texts then carry this number instead of the name.
    ranked = checkpointed(names.orderBy(F.desc("layoff_events"), "company").withColumn("rank", F.monotonically_increasing_id()))

    text = Window.partitionBy("key", "check")
    shared = (_shortened(ranked.where(F.char_length("company") >= LEAST_CHARACTERS))
              .withColumns({"first": F.min("rank").over(text), "last": F.max("rank").over(text)}).where("first < last"))
    # Only the most frequent name counts, so names never meet in pairs.
    whole = F.col("place") == 0
    replaced = F.min("rank").over(Window.partitionBy("key", "check", "place"))
    swapped = F.min("rank").over(Window.partitionBy("key", "check", "letter").orderBy("place").rangeBetween(-1, 1))
    added = F.when(whole, F.min(F.when(~whole, F.col("rank"))).over(text)).otherwise(F.min(F.when(whole, F.col("rank"))).over(text))
    usual = (shared.select("rank", F.least(replaced, swapped, added).alias("usual")).where("usual < rank")
             .groupBy("rank").agg(F.min("usual").alias("usual")))
    return (ranked.join(usual, "rank")
            .join(ranked.select(F.col("rank").alias("usual"), F.col("company").alias("usual_company")), "usual")
            .select("company", "usual_company", "layoff_events", "total_laid_off"))


def matched_uploads(uploads: DataFrame, reports: DataFrame, days: int = 7) -> DataFrame:
    """Each upload with the nearest report of its company, at most ``days`` days before or after.

    Nearest in days, then in head count; ties go to the earlier date, then to the smaller count.
    Companies are compared without outer white space and case; a null company fits nothing. Uploads
    without a fitting report have nulls, and one report may serve several uploads.

    First the nearest dates are found, of which an upload has two at most; then the nearest counts
    on those dates, next to the upload's own in their order. Joins are merges, for Spark guesses
    sizes from compressed files and would send large tables through the driver.
    """
    key = ["name", "date", "total_laid_off"]
    named = uploads.select(folded("company").alias("name"), "company", "date", "total_laid_off")
    asked = named.where("name is not null").select(*key).distinct()
    known = reports.select(folded("company").alias("name"), F.col("date").alias("report_date"),
                           F.col("total_laid_off").alias("found")).where("name is not null").distinct()

    # A company's dates stand in one order, no more than the calendar has; each sees the next report on both sides.
    dates = (asked.select("name", "date", F.lit(None).cast("date").alias("report_date"), F.lit(True).alias("asked"))
             .unionByName(known.select("name", F.col("report_date").alias("date"), "report_date", F.lit(False).alias("asked")))
             .groupBy("name", "date").agg(F.max("report_date").alias("report_date"), F.max("asked").alias("asked")))
    company = Window.partitionBy("name")
    before = F.last("report_date", True).over(company.orderBy("date"))
    after = F.last("report_date", True).over(company.orderBy(F.desc("date")))
    nearest = (dates.withColumn("away", F.least(F.date_diff("date", before), F.date_diff(after, "date")))
               .where(F.col("asked") & (F.col("away") <= days)).select("name", "date", "away"))
    both = F.explode(F.array_distinct(F.array(F.date_sub("date", F.col("away")), F.date_add("date", F.col("away")))))
    wanted = join_groups(asked, nearest.hint("merge"), ["name", "date"]).select(*key, both.alias("report_date"))

    # On each date counts of reports and uploads stand in one order; reports are seen from both sides.
    line = (wanted.withColumn("found", F.lit(None).cast("bigint"))
            .unionByName(known.select("name", F.lit(None).cast("date").alias("date"), F.col("found").alias("total_laid_off"),
                                      "report_date", "found")))
    day = Window.partitionBy("name", "report_date")
    below = F.last("found", True).over(day.orderBy("total_laid_off").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.last("found", True).over(day.orderBy(F.desc("total_laid_off")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    apart = F.abs(F.col("found").cast("decimal(20,0)") - F.col("total_laid_off"))
    chosen = (line.withColumn("near", F.array(below, above)).where("date is not null")
              .select(*key, "report_date", F.explode("near").alias("found")).where("found is not null")
              .groupBy(*key).agg(F.min(F.struct(apart.alias("apart"), "report_date", "found")).alias("r")))
    return join_groups(named, chosen.hint("merge"), key, "left").select(
        "company", "date", "total_laid_off", F.col("r.report_date").alias("report_date"),
        F.col("r.found").alias("report_total_laid_off"))
