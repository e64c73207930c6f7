"""The product dimension: SKUs, subcategories and their parent categories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.json_text import get_json_scalar
from appmarts.jobs import job
from appmarts.sources.inputs import read_input, read_inputs
from appmarts.sources.schemas import DELETED_COLUMN


def is_live() -> Column:
    """Return a predicate for rows whose soft-delete flag is false. Null flags do not match."""
    return F.col(DELETED_COLUMN).eqNullSafe(False)


def subcategory_ids() -> Column:
    """Return a product's subcategory IDs as an array, or null if the product is not live.

    The list is split as a plain string, so '[]' or a list with spaces yields a single element
    that matches no category.
    """
    ids_text = F.replace(F.replace("subcategories", F.lit('["')), F.lit('"]'))
    return F.when(is_live(), F.split(ids_text, '","'))


def resolve_category_names(categories: DataFrame, language: str = "en") -> DataFrame:
    """Resolve the ``sub_category`` and parent ``category`` names of each live category.

    A category without a parent is its own ``category``, with a null ``sub_category``. Any parent
    with a non-null title is matched, even if it is soft-deleted.
    """
    named = categories.withColumn(
        "name", F.replace(get_json_scalar("title", language), F.lit('"'))
    )
    parents = named.filter(F.col("title").isNotNull()).select(
        F.col("_id").alias("parent_id"), F.struct("name").alias("parent")
    )
    has_parent = F.col("parent").isNotNull()
    return (
        named.filter(is_live())
        .join(parents, "parent_id", "left")
        .select(
            F.col("_id").alias("category_id"),
            F.when(has_parent, F.col("name")).alias("sub_category"),
            F.when(has_parent, F.col("parent.name"))
            .otherwise(F.col("name"))
            .alias("category"),
        )
    )


def build_product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per product and subcategory, or a single row for a product with none."""
    category_names = resolve_category_names(categories).withColumnRenamed(
        "category_id", "subcategory_id"
    )
    return (
        products.withColumnRenamed("_id", "product_id")
        .withColumn("subcategory_id", F.explode_outer(subcategory_ids()))
        .join(category_names, "subcategory_id", "left")
        .select("product_id", "sku", "subcategory_id", "sub_category", "category")
    )


@job
def product_category_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each product's SKU, subcategories and parent categories, honouring soft deletes."""
    return build_product_dimension(
        *read_inputs(spark, input_dir, "products", "categories")
    )


@job
def not_deleted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return live products, excluding those whose soft-delete flag is true or null."""
    return (
        read_input(spark, input_dir, "products").filter(is_live()).drop(DELETED_COLUMN)
    )


@job
def product_subcategories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bridge table between live products and their subcategories."""
    return read_input(spark, input_dir, "products").select(
        F.col("_id").alias("product_id"),
        F.explode(subcategory_ids()).alias("subcategory_id"),
    )


@job
def category_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the subcategory and category names used in reports for each live category."""
    return resolve_category_names(read_input(spark, input_dir, "categories"))
