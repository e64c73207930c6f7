"""Import the promoters' form sheet from CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.windows import with_group_aggregates
from appmarts.plans.acquisition.forms import merge_resubmissions
from appmarts.scratch import materialize, resolve_output_dir
from appmarts.sources.schemas import PROMO_FORMS_SCHEMA
from appmarts.sources.tables import publish

# CSV options for spreadsheet exports: a header row, doubled quotes and multiline quoted fields.
SHEET_FORMAT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet and tag invalid rows with a ``reason``. A header mismatch fails the read.

    Text is preserved as is, except that in files with CRLF line endings, Spark also normalizes
    CRLF to LF inside fields.
    """
    raw_df = spark.read.options(**SHEET_FORMAT).csv(
        path,
        schema=f"{PROMO_FORMS_SCHEMA}, unreadable_text string",
        enforceSchema=False,
        columnNameOfCorruptRecord="unreadable_text",
    )
    string_cols = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    reason = (
        F.when(F.col("unreadable_text").isNotNull(), "unreadable")
        .when(F.col("contact").isNull(), "no_contact")
        .when(F.col("submitted_at").isNull(), "no_time")
    )
    normalized_df = raw_df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_cols}
    )
    return normalized_df.withColumn("reason", reason)


def flag_first_submission(contacts: DataFrame) -> DataFrame:
    """Add ``is_first``, which flags each contact's earliest submission, including ties."""
    aggs = {"earliest": (F.min, F.col("submitted_at"))}
    df = with_group_aggregates(contacts, ["contact"], aggs, spread_by="submitted_at")
    return df.withColumn("is_first", F.col("submitted_at") == F.col("earliest")).drop(
        *aggs
    )


@job
def import_form_sheet(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the form sheet: quarantine invalid rows, merge resubmissions, flag first submissions.

    ``input_dir`` is the sheet's CSV file or a directory of such files. Multiline CSV is not
    splittable across tasks, so export very large sheets as multiple files.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    sheet_df = materialize(read_sheet(spark, input_dir))
    publish(sheet_df.dropna(subset="reason"), output_dir, "promo_forms_quarantine")
    contacts = merge_resubmissions(sheet_df.filter(F.col("reason").isNull()))
    return publish(flag_first_submission(contacts), output_dir, "promo_contacts")
