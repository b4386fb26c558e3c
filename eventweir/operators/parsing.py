"""Parse message text into rows in Arrow batches. This is the only place where messages are parsed in Python."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from eventweir.functions.columns import ColumnOrName
from eventweir.functions.trees import Tree, make_decoder
from eventweir.operators.partitioning import repartition_if_small

RowExtractor = Callable[[Tree], list[tuple] | None]


def extract_message_rows(
    text: ColumnOrName, extract_rows: RowExtractor, row_schema: str, exact: bool = False
) -> Column:
    """Return the rows ``extract_rows`` finds in the text's leading JSON object as an array, or null without an object.

    Only the text column is sent to Python, so predicate pushdown and column pruning still apply to the others.
    Duplicate texts in a batch are parsed once. With ``exact``, numbers are parsed without loss of precision.
    """
    result_type = ArrayType(StructType.fromDDL(row_schema))
    arrow_type = to_arrow_type(result_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        trees = map(make_decoder(exact), encoded.dictionary.to_pylist())
        rows = [None if tree is None else extract_rows(tree) for tree in trees]
        return pa.array(rows, arrow_type).take(encoded.indices)

    return arrow_udf(parse_batch, result_type)(make_valid_utf8(text))


def explode_messages(
    messages: DataFrame,
    extract_rows: RowExtractor,
    row_schema: str,
    exact: bool = False,
) -> DataFrame:
    """Replace each message's ``payload`` with the rows extracted from it, dropping messages with no JSON object."""
    rows = extract_message_rows("payload", extract_rows, row_schema, exact)
    return repartition_if_small(messages).select("*", inline(rows)).drop("payload")
