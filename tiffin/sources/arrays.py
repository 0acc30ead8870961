"""Read the elements of JSON array files of any size.

Small files are parsed whole. Large files do not fit in a single value or task, so they are read as
fragments delimited by closing braces. Running counts of quotes and brackets identify the fragments
that end a top-level element. The array is split at those boundaries into smaller arrays, which are
parsed like small files. The file is well formed if and only if all of its parts are.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, regexp_count, when

from tiffin.functions.times import moment
from tiffin.operators.joins import skew_join
from tiffin.operators.ordering import with_running_total, sum_preceding
from tiffin.session import configure_session
from tiffin.sources.documents import array_elements
from tiffin.storage.scratch import materialize

WHOLE_FILE_BYTES = 8 << 20
# Target part size. A large array is split after an element with probability ~ size / PART_BYTES.
PART_BYTES = 256 << 10

_COLUMNS = ("run_ts", "path", "broken", "bigint(doc_index) AS doc_index", "is_document")
_PAYLOAD = "IF(broken OR is_document, payload, to_json(document)) AS payload"


def read_texts(
    spark: SparkSession,
    folder: str,
    separator: str | None = None,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Read a folder partitioned by run, with one ``body`` per file or per ``separator`` fragment.

    If ``runs`` is given, only those subfolders are listed and read.
    """
    paths = [f"{folder}/{run}" for run in runs] or [folder]
    options = {
        "pathGlobFilter": "*.{json,txt}",
        **({"basePath": folder} if runs else {}),
    }

    def load(schema: str) -> DataFrame:
        reader = configure_session(spark).read.schema(schema).options(**options)
        return reader.text(paths, wholetext=separator is None, lineSep=separator)

    try:
        text_df = load("body string, run_ts timestamp_ntz")
    except AnalysisException as error:
        # Spark cannot discover run_ts as a partition column until at least one file exists.
        if error.getCondition() != "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE":
            raise
        text_df = load("body string").withColumn("run_ts", moment(None))
        if text_df.inputFiles():
            raise ValueError(
                f"the files in {folder} must lie in a subfolder per run"
            ) from error
    return text_df.selectExpr(
        "run_ts",
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        "body",
    )


def read_elements(
    spark: SparkSession, folder: str, runs: Sequence[str] = ()
) -> DataFrame:
    """Return one row per array element, with its ``doc_index`` and JSON ``payload``.

    A malformed file yields a single row flagged ``broken``. Its payload is the file's text or, for
    a large file, the first malformed part.
    """
    small_files = read_texts(spark, folder, runs=runs).filter(
        f"size <= {WHOLE_FILE_BYTES}"
    )
    elements = array_elements(small_files, payload=True).selectExpr(*_COLUMNS, _PAYLOAD)
    elements = elements.filter("broken OR doc_index IS NOT NULL")
    fragments = read_texts(spark, folder, "}", runs).filter(
        f"size > {WHOLE_FILE_BYTES}"
    )
    return (
        elements
        if fragments.isEmpty()
        else elements.union(_explode_parts(_split_into_parts(fragments)))
    )


def _split_into_parts(fragments: DataFrame) -> DataFrame:
    """Reassemble each file's fragments into smaller JSON arrays, numbered by ``part``.

    Every part except the first starts with a placeholder element.
    """

    def build_depth_delta_expr(text_expr: str) -> str:
        return rf"regexp_count({text_expr}, r'[\[{{]') - regexp_count({text_expr}, r'[\]}}]')"

    order_by = ["split", "place"]
    tokenized = fragments.selectExpr(
        "* EXCEPT (body)",
        "monotonically_increasing_id() AS place",
        "concat(body, '}') AS body",
        r"""concat(regexp_replace(body, r'(?s)\\.|[^\\"\[\]{]+', ''), '}') AS marks""",
    ).withColumn("quotes", regexp_count("marks", lit('"')))
    with_quote_counts = with_running_total(
        tokenized, ["path"], order_by, "quotes", "quotes_so_far"
    )
    requoted_expr = """concat(IF((quotes_so_far - quotes) % 2 = 1, '"', ''), marks)"""
    brackets_expr = f"""regexp_replace({requoted_expr}, '"[^"]*"?', '')"""
    with_depth = with_running_total(
        with_quote_counts.withColumn(
            "opened", expr(build_depth_delta_expr(brackets_expr))
        ),
        ["path"],
        order_by,
        "opened",
        "depth",
    )
    is_element_end = "depth = 1 AND quotes_so_far % 2 = 0"
    is_sampled = (
        f"pmod(xxhash64(place), {PART_BYTES}) < greatest(octet_length(body), 1024)"
    )
    with_split_points = with_depth.withColumn(
        "cut", expr(f"int({is_element_end} AND {is_sampled})")
    )
    parts = (
        with_running_total(with_split_points, ["path"], order_by, "cut", "cuts_so_far")
        .groupBy("run_ts", "path", "size", expr("cuts_so_far - cut AS part"))
        .agg(
            expr(
                "array_join(sort_array(collect_list((split, place, body))).body, '') AS body"
            )
        )
    )
    parts = materialize(parts, "array-parts")
    # The brace appended to the last fragment is spurious unless the bytes sum to the file size.
    file_stats = parts.groupBy("path", "size").agg(
        F.max("part").alias("last"),
        expr("int(sum(octet_length(body)) <> size) AS surplus"),
    )
    closed_body_expr = (
        "IF(part = last, left(body, length(body) - surplus), concat(body, ']'))"
    )
    return skew_join(parts, file_stats, ["path", "size"]).selectExpr(
        "run_ts",
        "path",
        "part",
        f"concat(IF(part = 0, '', '[{{}}'), {closed_body_expr}) AS body",
    )


def _explode_parts(parts: DataFrame) -> DataFrame:
    elements = array_elements(parts, payload=True).selectExpr(
        *_COLUMNS, _PAYLOAD, "part"
    )
    elements = elements.withColumn("doc_index", expr("doc_index - int(part > 0)"))
    elements = materialize(
        elements.filter("broken OR doc_index >= 0"), "array-elements"
    )
    # The window functions run over just one narrow row per part.
    first_broken_part = F.min(when(col("spoilt"), col("part"))).over(
        Window.partitionBy("path")
    )
    part_offsets = (
        elements.groupBy("path", "part")
        .agg(count("doc_index").alias("count"), bool_or("broken").alias("spoilt"))
        .withColumns(
            {
                "before": sum_preceding("count", ["path"], "part"),
                "first": first_broken_part,
            }
        )
    )
    return (
        skew_join(elements, part_offsets, ["path", "part"])
        .filter("first IS NULL OR part = first")
        .withColumn("doc_index", expr("before + doc_index"))
        .select(*elements.drop("part").columns)
    )
