"""Fixtures for the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.made_up import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA
from tiffin.llm.encoding import get_tokenizer_path
from tiffin.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with three partitions.

    Each DataFrame has extra columns whose names collide with the operators' internal columns.
    """

    def make_df(rows: Sequence[Sequence], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
        return (
            spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)
        )

    return make_df


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Return the path to the tokenizer that the queries use."""
    return get_tokenizer_path(TOKENIZER)
