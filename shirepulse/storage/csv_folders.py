"""CSV exports written as folders of ordered part files, at paths that are stable across runs."""

import csv
import io
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from shirepulse.storage import files

# Write standard CSV. By default Spark escapes quotes with a backslash, trims fields and quotes empty strings.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _encode_header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue().encode()


def write_csv_folders(
    df: DataFrame, name_column: str, target: str, required_names: Iterable[str] = ()
) -> list[str]:
    """Write ``df``, already sorted by ``name_column`` first, to ``<target>/<name>/`` folders and return their paths.

    A single job writes all exports to a staging folder, then each complete export is renamed to its final path.
    Readers see the old export, the new one or briefly neither, but never a mix. Nothing is deleted: previous exports
    are archived under ``<target>/_runs/``. Empty exports listed in ``required_names`` get a header-only file.
    """
    spark = df.sparkSession
    target = files.qualify_path(spark, target)
    run_dir = files.join(target, "_runs", uuid.uuid4().hex)
    staging_dir = files.join(run_dir, "new")
    df.write.options(**CSV_OPTIONS).partitionBy(name_column).csv(staging_dir)
    staged = {
        unquote(folder.removeprefix(f"{name_column}=")): folder
        for folder in files.list_folder_names(staging_dir)
    }
    for name in set(required_names) - staged.keys():
        files.write(
            files.join(staging_dir, name, "part-00000.csv"),
            _encode_header(df.drop(name_column).columns),
        )
        staged[name] = name

    output_paths = {name: files.join(target, name) for name in sorted(staged)}
    for name, output_path in output_paths.items():
        if files.exists(output_path):
            files.rename(spark, output_path, files.join(run_dir, "replaced", name))
        files.rename(spark, files.join(staging_dir, staged[name]), output_path)
    return list(output_paths.values())
