"""Apply a Python generator to a small number of large rows, such as whole files."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftpanel.runtime.session import register_module_by_value

_BATCH_ROWS = 4096
_BATCH_CHARACTERS = 4 << 20


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Call ``func`` with each row's values and return the tuples it yields as rows of ``schema``.

    Output is streamed in small Arrow batches, so a task never has to hold a row's entire output in memory.
    """
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for output in func(*(value.as_py() for value in values)):
                    buffer.append(output)
                    n_chars += sum(
                        len(value) for value in output if isinstance(value, str)
                    )
                    if len(buffer) >= _BATCH_ROWS or n_chars >= _BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, row_type)
                        )
                        buffer, n_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_batches, schema)


register_module_by_value(__name__)
