"""Read the input tables in a data folder."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.register import CONTRIBUTION_HEADERS, ESTIMATE_HEADERS, PROVINCE_CODES
from giftpanel.runtime.paths import SharedPath
from giftpanel.sources.archives import read_zip_folder
from giftpanel.sources.csv_files import read_csv
from giftpanel.sources.listing import fingerprint


class Inputs:
    """Reader for a folder that stores each input as ``NAME.parquet``, either a single file or a folder of files.

    The two archive inputs may instead be plain ``.zip`` files anywhere under a folder ``NAME``. The
    records and the provincial estimates may be ``NAME.csv``, a file or folder in the published format,
    which supplies the columns needed to build the two curated tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the Parquet path of an input."""
        return f"{self._data_dir}/{name}.parquet"

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes whenever a file in these inputs is added, removed or rewritten."""
        candidate_paths = (
            f"{self._data_dir}/{name}{suffix}"
            for name in names
            for suffix in (".parquet", ".csv", "")
        )
        return ", ".join(
            filter(None, (fingerprint(self._spark, path) for path in candidate_paths))
        )

    def records(self) -> DataFrame:
        """Read the register extract, with one row per delivered record and fields as raw strings."""
        return self._read_extract("contribution_records", CONTRIBUTION_HEADERS)

    def amendments(self) -> DataFrame:
        """Read later additions, corrections and withdrawals, each containing the full new record."""
        return self._read("contribution_amendments")

    def contribution_archives(self) -> DataFrame:
        """Read the zipped CSV extracts as downloaded, including corrupt and duplicate downloads."""
        return self._read_downloads("contribution_archives")

    def population_archives(self) -> DataFrame:
        """Read the zipped releases of the full population series as downloaded."""
        return self._read_downloads("population_archives")

    def extract_files(self) -> DataFrame:
        """Read the unzipped CSV extracts, one whole file per row."""
        return self._read("extract_files")

    def population_estimates(self) -> DataFrame:
        """Read quarterly population estimates by province as raw strings."""
        return self._read_extract("population_estimates", ESTIMATE_HEADERS)

    def town_estimates(self) -> DataFrame:
        """Read quarterly population estimates by town as raw strings, with their release timestamps."""
        return self._read("town_estimates")

    def town_codes(self) -> DataFrame:
        """Read the lookup from town name to code and province. A town's former names map to the same code."""
        return self._read("town_codes")

    def province_codes(self) -> DataFrame:
        """Read the lookup from province name to code, falling back to the standard codes if it is missing."""
        if self._has("province_codes"):
            return self._read("province_codes")
        default_codes = F.create_map(
            *map(F.lit, chain.from_iterable(PROVINCE_CODES.items()))
        )
        return self._spark.range(1).select(
            F.explode(default_codes).alias("province_name", "province_code")
        )

    def _has(self, name: str) -> bool:
        return SharedPath(self._spark, self.path(name)).exists()

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self.path(name))

    def _read_extract(self, name: str, headers: Mapping[str, str]) -> DataFrame:
        csv_path = f"{self._data_dir}/{name}.csv"
        if not self._has(name) and SharedPath(self._spark, csv_path).exists():
            return read_csv(self._spark, csv_path, headers)
        return self._read(name)

    def _read_downloads(self, name: str) -> DataFrame:
        return (
            self._read(name)
            if self._has(name)
            else read_zip_folder(self._spark, f"{self._data_dir}/{name}")
        )
