"""Raw JSON answers of a paged feed endpoint, read by Spark itself.

An answer is one row: the run and page it was asked for, the HTTP status and the
body as sent. Requests are repeated after failures, so a page can have several
answers; the first usable one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = ["run_id", "pagenumber"]
_BODY = "STRUCT<status: STRING, pagesize: STRING, totalrecordcount: STRING, row: ARRAY<STRUCT<field: ARRAY<STRUCT<name: STRING, value: VARIANT>>>>>"
_END = "end of body"


def _entry(field: Column) -> Column:
    """A name with its value: integers in ``number``, anything else as text in ``value``."""
    value = field["value"]
    whole = F.schema_of_variant(value) == "BIGINT"
    return F.struct(
        field["name"].alias("name"),
        F.when(~whole, F.try_variant_get(value, "$", "string")).alias("value"),
        F.when(whole, F.try_variant_get(value, "$", "bigint")).alias("number"),
    )


def read_answers(answers: DataFrame, good: str = "S") -> DataFrame:
    """``answers`` with ``records`` (their field lists) and the ``reason`` why an answer is unusable.

    A usable answer has HTTP status 200 and a body that is one complete JSON object
    whose status is ``good``; its reason is NULL. A record without fields is an
    empty list. The envelope's ``pagesize`` and ``totalrecordcount`` are added as text.
    The body stays only where the answer is unusable.
    """
    # an object after the body shows that the body ends where it should
    closed = F.concat(F.lit("["), F.col("body"), F.lit(f',{{"status":"{_END}"}}]'))
    parsed = answers.withColumn("_parts", F.when(F.col("http_status") == 200, F.from_json(closed, f"ARRAY<{_BODY}>")))
    first, second = F.get("_parts", F.lit(0)), F.get("_parts", F.lit(1))
    complete = (F.size("_parts") == 2) & first.isNotNull() & second["status"].eqNullSafe(_END)
    reason = (
        F.when(F.col("http_status").isNull(), "no answer")
        .when(F.col("http_status") != 200, F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
        .when(~F.coalesce(complete, F.lit(False)), "body is not one complete JSON object")
        .when(~first["status"].eqNullSafe(good), F.concat(F.lit("page status "), F.coalesce(first["status"], F.lit("missing"))))
    )
    no_fields = F.array().cast("ARRAY<STRUCT<name: STRING, value: STRING, number: BIGINT>>")
    fields = F.transform(first["row"], lambda row: F.coalesce(F.transform(row["field"], _entry), no_fields))
    return (
        parsed.withColumn("reason", reason)
        .withColumn("records", F.when(F.col("reason").isNull(), fields))
        .withColumns({name: first[name] for name in ("pagesize", "totalrecordcount")})
        .withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        .drop("_parts")
    )


def first_usable(read: DataFrame) -> DataFrame:
    """The first usable answer of each page, from the rows of `read_answers`.

    The few later answers are found from the narrow columns and taken out, so the
    records themselves need not be shuffled.
    """
    usable = read.where("reason IS NULL")
    arrival = Window.partitionBy(*PAGE).orderBy("received_at", "answer_id")
    later = usable.select(*PAGE, "received_at", "answer_id").withColumn("_nth", F.row_number().over(arrival))
    return usable.join(later.where("_nth > 1").select("answer_id"), "answer_id", "left_anti")


def landed_records(read: DataFrame) -> DataFrame:
    """One row per record in the first usable answer of each page."""
    pages = first_usable(read).select(*PAGE, "appid", F.posexplode("records").alias("pos", "field"))
    return pages.select(*PAGE, "pos", "appid", "field")


def landed_pages(read: DataFrame, good: str = "S") -> DataFrame:
    """The first usable answer of each page in the layout of the landing folder, records nested."""
    placed = F.transform("records", lambda fields, pos: F.struct(pos.alias("pos"), fields.alias("field")))
    return first_usable(read).select(
        F.col("answer_id").alias("page_id"),
        F.col("run_id").alias("batch_id"),
        "appid",
        F.col("pagenumber").cast("string").alias("pagenumber"),
        "pagesize",
        "totalrecordcount",
        F.lit(good).alias("status"),
        F.col("received_at").alias("landed_at"),
        F.coalesce(placed, F.array()).alias("records"),
    )


def unanswered_pages(read: DataFrame) -> DataFrame:
    """Pages that were asked for and never got a usable answer, with the number of tries."""
    tries = read.groupBy(*PAGE).agg(
        F.max("appid").alias("appid"), F.count("*").alias("tries"), F.count_if(F.col("reason").isNull()).alias("_usable")
    )
    return tries.where("_usable = 0").drop("_usable")
