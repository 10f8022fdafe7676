"""What providers changed when they revised a notice's text."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobrief.functions import word_edits
from aerobrief.functions.text import collapse_ws, has_text, normalise_code, strip_ws

EDIT = (
    T.StructType().add("words_deleted", T.LongType()).add("words_inserted", T.LongType())
    .add("edits", T.ArrayType(T.StructType().add("op", T.StringType()).add("words", T.StringType())))
)


# Sent along with the job, so that workers need not have the package.
cloudpickle.register_pickle_by_value(word_edits)
_edit = F.arrow_udf(word_edits.edit_columns, EDIT)


def notice_text_edits(snapshots: DataFrame) -> DataFrame:
    """One row for each new text of a notice, with the shortest edit from the text before it.

    A notice's texts come in the order in which they were first fetched. Texts
    that differ in white space only are one text. Copies combine before rows
    are shuffled, so only different texts are put in order and compared.
    """
    words = strip_ws(collapse_ws(F.col("text")))
    texts = (
        snapshots.where((F.col("notam_no") != "") & has_text(F.col("text")))
        .groupBy(normalise_code(F.col("icao")).alias("icao"), "notam_no", words.alias("new_text"))
        .agg(F.min("fetched_at").alias("revised_at"))
    )
    in_order = Window.partitionBy("icao", "notam_no").orderBy("revised_at", "new_text")
    revised = texts.select(
        "icao", "notam_no", (F.row_number().over(in_order) - 1).alias("revision"), "revised_at",
        F.lag("new_text").over(in_order).alias("old_text"), "new_text",
    ).where("revision > 0")
    return revised.withColumn("_edit", _edit("old_text", "new_text")).select(*revised.columns, "_edit.*")
