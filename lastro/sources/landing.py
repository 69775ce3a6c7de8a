"""Read and write landing files: UTF-8 JSON arrays of records, stored in one directory per feed.

Each file is represented as a row with the ``FILE_COLUMNS`` schema, whether it comes from a
directory or an export. Files are read, written and moved on the executors.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions import json_arrays
from lastro.model.feeds import Feed
from lastro.sources import files, frames

FILE_SUFFIX = ".json"
FILE_COLUMNS = {
    "nome_arquivo": "string",
    "entidade": "string",
    "recebido_em": "timestamp_ntz",
    "conteudo": "string",
}
MAX_RECORDS_PER_FILE = 10_000
MAX_INFERRED_COLUMNS = 1_000

# Lineage identifies a file by this relative path, regardless of the lakehouse location.
LINEAGE_PATH_EXPRESSION = (
    "concat_ws('/', 'data/landing', entidade, nome_arquivo) AS filename"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# File names that Spark skips as hidden, treats as glob patterns or cannot parse as a path.
_SPARK_UNSAFE_NAME_PATTERN = re.compile(r"^[_.]|[:*?\\{}\[\]]")


def list_pending_files(folder: str) -> list[pa.fs.FileInfo]:
    """List the files in a feed's directory that are ready to load."""
    return [
        e
        for e in files.list_entries(folder)
        if e.is_file and e.base_name.endswith(FILE_SUFFIX)
    ]


def filter_by_feeds(files_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter to files from the given feeds, including incomplete uploads."""
    return files_df.where(F.col("entidade").isin([feed.name for feed in feeds]))


def filter_loadable_files(files_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter to files from the given feeds that are ready to load."""
    return filter_by_feeds(files_df, *feeds).where(
        F.col("nome_arquivo").endswith(FILE_SUFFIX)
    )


def read_files(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    entries: Sequence[pa.fs.FileInfo] | None = None,
) -> DataFrame:
    """Read ``entries`` (default: all of the feed's pending files) with their UTC arrival times.

    Uses Spark's reader, falling back to Arrow for empty files and names that Spark cannot handle.
    """
    entries, folder = (
        list_pending_files(folder) if entries is None else entries
    ), files.qualify_path(folder)
    spark_files, arrow_files = [], []
    for entry in entries:
        is_spark_readable = entry.size and not _SPARK_UNSAFE_NAME_PATTERN.search(
            entry.base_name
        )
        (spark_files if is_spark_readable else arrow_files).append(entry)
    dfs = [frames.empty(spark, FILE_COLUMNS)]
    if spark_files:
        binary_df = spark.read.format("binaryFile").load(
            [f"{folder}/{e.base_name}" for e in spark_files]
        )
        dfs.append(
            _as_file_rows(
                frames.coalesce_small_files(
                    binary_df, sum(e.size for e in spark_files)
                ),
                feed,
            )
        )
    if arrow_files:
        dfs.append(_as_file_rows(_fetch_with_arrow(spark, folder, arrow_files), feed))
    return frames.union_by_name(dfs)


def _as_file_rows(binary_df: DataFrame, feed: Feed) -> DataFrame:
    since_epoch = "unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
    return binary_df.selectExpr(
        "substring_index(path, '/', -1) AS nome_arquivo",
        f"'{feed.name}' AS entidade",
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch} AS recebido_em",
        "CAST(content AS string) AS conteudo",
    )


def _fetch_with_arrow(
    spark: SparkSession, folder: str, entries: Sequence[pa.fs.FileInfo]
) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                yield batch.slice(index, 1).append_column("content", [files.read(path)])

    listing = pa.table(
        {
            "path": [f"{folder}/{entry.base_name}" for entry in entries],
            "modificationTime": [entry.mtime for entry in entries],
            "length": [entry.size for entry in entries],
        }
    )
    return frames.repartition_across_cores(
        spark.createDataFrame(listing), "path"
    ).mapInArrow(read_contents, _BINARY_FILE_SCHEMA)


def parse_files(files_df: DataFrame, object_type: str) -> DataFrame:
    """Parse each file's content into a ``records`` column, which is null for corrupt files."""
    # Explode a single-element array so the optimizer cannot inline the parser into later filters.
    records_col = F.explode(F.array(json_arrays.parse("conteudo", object_type)))
    parsed_df = files_df.withColumn("records", records_col).drop("conteudo")
    return parsed_df.withColumn("records", json_arrays.objects("records"))


def raw_record_schema(feed: Feed) -> str:
    """Return an all-string schema for the feed, so one bad value cannot invalidate other fields."""
    return f"struct<{frames.to_ddl(dict.fromkeys(feed.columns, 'string'))}>"


def records(
    parsed_df: DataFrame, feed: Feed, special_numbers: bool = False
) -> DataFrame:
    """Explode parsed files into one row per record, with the feed's columns and ``filename``."""
    cast_exprs = (
        f"{json_arrays.cast_field_sql(f'`{name}`', data_type, special_numbers)} AS `{name}`"
        for name, data_type in feed.columns.items()
    )
    return parsed_df.selectExpr("inline(records)", LINEAGE_PATH_EXPRESSION).selectExpr(
        *cast_exprs, "filename"
    )


def parse_tagged_records(files_df: DataFrame) -> DataFrame:
    """Explode valid files into ``position`` and ``record``, a map that preserves JSON types."""
    tagged_df = files_df.withColumn("conteudo", json_arrays.tag_strings("conteudo"))
    parsed_df = parse_files(tagged_df, json_arrays.GENERIC_OBJECT_TYPE)
    return parsed_df.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (position, record)"
    )


def extract_rescued_values(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract the fields in valid files that :func:`records` drops or casts to null.

    Duplicate keys within a record are deduplicated, keeping the last value.
    """
    keys = "map_keys(record)"
    is_last = f"NOT array_contains(slice({keys}, at + 2, size(record)), entry.key)"
    deduplicated = (
        f"map_from_entries(filter(map_entries(record), (entry, at) -> {is_last}))"
    )
    record_expr = f"if(size(array_distinct({keys})) = size(record), record, {deduplicated}) AS record"
    is_known = f"key IN {tuple(f's{name}' for name in feed.columns)}"
    untagged_value = "if(startswith(value, 's'), substr(value, 2), value)"
    is_unparsable = " OR ".join(
        f"key = 's{name}' AND value IS NOT NULL AND {json_arrays.cast_field_sql(untagged_value, data_type)} IS NULL"
        for name, data_type in feed.columns.items()
        if data_type != "string"
    )
    record_id = json_arrays.untag_sql(f"record['s{feed.key}']")
    return (
        parse_tagged_records(files_df)
        .selectExpr(
            LINEAGE_PATH_EXPRESSION, "position + 1L AS record_number", record_expr
        )
        .selectExpr(
            "filename", "record_number", f"{record_id} AS record_id", "explode(record)"
        )
        .where(f"NOT {is_known} OR {is_unparsable}")
        .selectExpr(
            "* EXCEPT (key, value)",
            "substr(key, 2) AS field_name",
            f"if({is_known}, 'unparsable', 'unknown_field') AS reason",
            f"{json_arrays.json_type('value')} AS json_type",
            f"{json_arrays.to_json_sql('value')} AS json_value",
            "if(startswith(value, 's'), substr(value, 2), NULL) AS text_value",
        )
    )


def parse_with_inferred_schema(
    files_df: DataFrame, max_columns: int = MAX_INFERRED_COLUMNS
) -> DataFrame:
    """Parse valid files into records with one inferred column per field, plus ``filename``.

    Fields that are consistently integer, numeric or boolean get that type. All others are strings,
    with objects and arrays serialized as JSON. Case-insensitive name collisions are resolved by
    appending underscores, with more frequent fields taking precedence. Fields beyond
    ``max_columns`` are kept as strings in the ``other_fields`` map.
    """
    top_fields = (
        parse_tagged_records(files_df)
        .selectExpr("explode(record) AS (name, value)")
        .groupBy(F.expr("substr(name, 2) AS name"))
        .agg(F.expr(json_arrays.infer_type_sql("value")), F.count("*").alias("n"))
        .orderBy(F.desc("n"), "name")
        .take(max_columns + 1)
    )
    used_names = {"filename", "other_fields"}
    fields = {}
    for name, data_type, _ in top_fields[:max_columns]:
        column_name = name
        while column_name.casefold() in used_names:
            column_name += "_"
        used_names.add(column_name.casefold())
        fields[name] = F.col("record")[name].cast(data_type).alias(column_name)
    columns = [fields[name] for name in sorted(fields)]
    if len(top_fields) > max_columns:
        other_fields = F.map_filter("record", lambda name, _: ~name.isin(*fields))
        columns.append(other_fields.alias("other_fields"))
    parsed_df = parse_files(files_df, json_arrays.GENERIC_OBJECT_TYPE)
    return parsed_df.selectExpr(
        "explode(records) record", LINEAGE_PATH_EXPRESSION
    ).select(*columns, "filename")


def read_records(
    spark: SparkSession, folder: str, feed: Feed, special_numbers: bool = False
) -> DataFrame:
    """Read the records from all valid pending files in a feed's directory.

    Set ``special_numbers`` to parse the quoted "NaN" and "Infinity" from :func:`write_records`.
    """
    parsed_df = parse_files(read_files(spark, folder, feed), raw_record_schema(feed))
    return records(parsed_df, feed, special_numbers)


def list_files(
    spark: SparkSession, folders: Mapping[str, str], key_column: str
) -> DataFrame:
    """List each file's ``nome_arquivo`` and ``n_bytes``, with its folder key in ``key_column``."""
    columns = {key_column: "string", "nome_arquivo": "string", "n_bytes": "bigint"}
    if not folders:
        return frames.empty(spark, columns)
    folder_uris = [(key, files.qualify_path(folder)) for key, folder in folders.items()]

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, folder in (
                folder_uris[index] for index in batch["id"].to_pylist()
            ):
                rows = [
                    (key, e.base_name, e.size)
                    for e in files.list_entries(folder)
                    if e.is_file
                ]
                if rows:
                    yield pa.record_batch(list(zip(*rows)), names=list(columns))

    folder_ids_df = spark.range(len(folder_uris), numPartitions=len(folder_uris))
    return folder_ids_df.mapInArrow(list_folders, frames.to_ddl(columns))


def write_landing_files(files_df: DataFrame, landing_root: str) -> None:
    """Write each ``FILE_COLUMNS`` row as a file under ``landing_root``."""
    root = files.qualify_path(landing_root)

    def write_file(row: dict) -> None:
        relative_path = f"{row['entidade']}/{row['nome_arquivo']}"
        if ".." in relative_path.split("/"):
            raise ValueError(
                f"file would lie outside the landing folder: {relative_path}"
            )
        path = f"{root}/{relative_path}"
        content = row["conteudo"].encode()
        try:
            files.create_atomically(path, content)
        except FileExistsError:
            # A previous attempt of this task may have already written the file.
            if files.read(path) != content:
                raise

    frames.for_each_row(
        files_df.select("entidade", "nome_arquivo", "conteudo"), write_file
    )


def write_records(
    df: DataFrame,
    landing_root: str,
    feed: Feed,
    max_records: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Export a feed's columns as new landing files of up to ``max_records`` records each.

    Each task batches its own rows, which avoids a shuffle. Files get their final names only after
    Spark has committed all of them, so task retries cannot produce duplicate records.
    """

    def chunk_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, batch.num_rows, max_records), batch.num_rows]
            chunks = pa.ListArray.from_arrays(offsets, batch["record"])
            yield pa.record_batch({"objects": pc.binary_join(chunks, ",\n")})

    root = files.qualify_path(landing_root)
    feed_dir = f"{root}/{feed.name}"
    files.make_folder(feed_dir)
    record_json = F.to_json(F.struct(*feed.columns), {"ignoreNullFields": "false"})
    chunks_df = df.select(record_json.alias("record")).mapInArrow(
        chunk_records, "objects string"
    )
    arrays_df = chunks_df.select(F.concat(F.lit("[\n"), "objects", F.lit("\n]")))
    with files.temporary_folder(root) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        arrays_df.write.options(maxRecordsPerFile=1, compression="none").text(parts_dir)
        staged_df = list_files(df.sparkSession, {parts_dir: parts_dir}, "folder")
        final_name = F.regexp_replace(
            "nome_arquivo", r"^part(.*)\.txt$", f"{feed.name}$1{FILE_SUFFIX}"
        )
        moves_df = staged_df.where("nome_arquivo LIKE 'part-%' AND n_bytes > 0").select(
            F.concat_ws("/", "folder", "nome_arquivo").alias("source"),
            F.concat_ws("/", F.lit(feed_dir), final_name).alias("target"),
        )

        def publish_file(move: dict) -> None:
            if not files.exists(move["target"]):
                files.move(move["source"], move["target"])

        frames.for_each_row(
            frames.repartition_across_cores(moves_df, "source"), publish_file
        )
