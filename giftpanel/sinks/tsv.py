"""Write headerless tab-separated files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftpanel.functions.tsv import encode_field
from giftpanel.runtime.paths import SharedPath

_EXPORT_FILES_GLOB = "{part-*.txt,_*,.*.crc}"


def write_tsv(
    df: DataFrame,
    output_dir: str,
    order_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write ``df`` as TSV, overwriting any previous export; raise if ``output_dir`` contains anything else.

    With ``order_by``, the output is range-partitioned, so reading the files in name order gives a global sort.
    ``single_file`` coalesces all rows into one partition and is intended for small downloads.
    """
    target = SharedPath(df.sparkSession, output_dir)
    if target.exists() and (
        target.is_file()
        or target.count_entries() > target.count_entries(_EXPORT_FILES_GLOB)
    ):
        raise FileExistsError(
            f"{output_dir} holds something other than an earlier export"
        )
    if order_by:
        df = df.orderBy(*order_by)
    lines = df.select(
        F.concat_ws("\t", *(encode_field(df[name]) for name in df.columns))
    )
    (lines.coalesce(1) if single_file else lines).write.mode("overwrite").text(
        output_dir
    )
