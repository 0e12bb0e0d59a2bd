"""Build input tables from raw text files."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.functions.documents import parse_json_strict
from clerkwork.functions.text import trim_whitespace
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import with_columns_once, union_all
from clerkwork.operators.scratch import materialize
from clerkwork.operators.sequences import with_row_number
from clerkwork.sinks.exports import find_latest_export
from clerkwork.sources.published import PLAIN, PublishedListing, parse_file_date
from clerkwork.sources.schemas import HEADER, LIST_ARRAYS, LIST_DOCUMENT, SCHEMAS
from clerkwork.sources.tables import InputError

log = logging.getLogger(__name__)

FILE_KINDS = ("devices", "states", "cache", "invoice_status", "lists")
# File kinds that do not exist yet on the first run.
OPTIONAL_KINDS = ("states", "cache")
ENTRIES_PER_DOCUMENT = 1_000

# Between two commas in valid JSON, this can only match a complete array element. If the commas were
# inside strings, the quotes would enclose the gap between two strings, which contains a colon.
_STRING_ELEMENT = re.compile(
    r'[ \t\r\n]*+"(?:[^"\\:\x00-\x1f]++|\\[\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"[ \t\r\n]*+'
)
_POSITION_COLUMNS = ["block", "place_in_block"]


def read_files(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read the file-based input tables, given paths for any subset of ``FILE_KINDS``."""
    tables = {}
    if tool_file_dfs := [
        read_tool_files(spark, kind, paths[kind]) for kind in paths if kind != "lists"
    ]:
        tables["tool_files"] = union_all(tool_file_dfs)
    if "lists" in paths:
        listing = PublishedListing.at(spark, paths["lists"], PLAIN)
        for ignored_entry in listing.strays:
            log.warning(
                "%s is passed over: it is not named yyyyMMdd.json", ignored_entry.name
            )
        if not listing.lists:
            raise InputError(f"there are no lists at {paths['lists']}")
        list_paths = [entry.path for entry in listing.lists.values()]
        tables["whitelist_files"] = materialize(read_account_lists(spark, list_paths))
    return tables


def _read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines along with sort columns that restore their original order in each file."""
    lines = spark.read.text(path).selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place_in_block",
    )
    return materialize(lines)


def read_tool_files(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read a file or folder as ``tool_files`` rows of the given kind.

    A missing path returns no rows for states and cache, and raises ``InputError`` otherwise. The
    ``.json`` files in a states folder hold keys that a state line cannot represent, and get the
    kind ``state_records``. If a snapshot swap was interrupted, the snapshot is read from its
    staging path. A swap during the read fails the job instead of being treated as empty state.

    If a file has a section header for the kind, such as ``[devices]``, only the lines below it are
    returned; those above are settings and may contain a password. For a single file, line ids
    equal its line numbers.
    """
    if (resolved_path := find_latest_export(spark, path)) is None:
        if kind not in OPTIONAL_KINDS:
            raise InputError(f"there are no {kind} at {path}")
        return spark.createDataFrame([], SCHEMAS["tool_files"])
    lines = with_row_number(
        _read_ordered_lines(spark, resolved_path),
        "line_id",
        ["file_path", *_POSITION_COLUMNS],
    )
    section_headers = (
        lines.where(F.lower(trim_whitespace("value")) == f"[{kind}]")
        .groupBy("file_path")
        .agg(F.min("line_id").alias("heading_id"))
    )
    lines = lookup_join(
        lines, section_headers, ["file_path"], "left", spread_by=["line_id"]
    )
    if (
        kind == "devices"
        and not lines.where("line_id < heading_id AND value LIKE '%=%'").isEmpty()
    ):
        log.warning(
            "the settings at the top of %s are not read; give them as options", path
        )
    lines = lines.where("heading_id IS NULL OR line_id > heading_id")
    is_state_record = F.lit(kind == "states") & F.col("file_name").endswith(".json")
    file_kind = (
        F.when(is_state_record, "state_records").otherwise(kind).alias("file_kind")
    )
    return lines.select(
        "line_id", file_kind, "file_name", F.col("value").alias("line_text")
    )


def read_account_lists(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the tax office's ``yyyyMMdd.json`` files as ``whitelist_files`` rows of bounded size.

    A published list is one multi-gigabyte JSON document, which a JSON reader would parse in a
    single task. Instead, tasks split it on commas in parallel and replace runs of array elements
    with placeholders. The resulting outline is about a thousand times smaller, is valid if and only
    if the file is, and gives each run's array and position. An invalid file produces a single
    unparseable document.
    """
    raw_text = spark.read.text(paths, lineSep=",")
    file_names = [path.rpartition("/")[2] for path in paths]
    file_date_data = {
        "file_name": file_names,
        "list_date": [parse_file_date(name, PLAIN) for name in file_names],
    }
    file_dates = spark.createDataFrame(pa.table(file_date_data))
    raw_fragments = raw_text.selectExpr(
        "_metadata.file_name",
        "_metadata.file_size",
        "unix_micros(_metadata.file_modification_time) AS changed_at",
        "_metadata.file_block_start AS block",
        "binary(value) AS value",
    )
    schema = f"{raw_fragments.drop('value').schema.toDDL()}, place long, is_run boolean, content binary"
    fragments = materialize(
        raw_fragments.mapInArrow(_compact_block_fragments, schema)
    ).withColumns(
        {
            "content": F.col("content").cast("string"),
            "entry": F.concat_ws("-", F.lit(uuid.uuid4().hex), "block", "place"),
        }
    )
    outline_token = F.when(F.col("is_run"), F.format_string('"%s"', "entry")).otherwise(
        F.col("content")
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("block", "place", outline_token.alias("shown")))
    )
    # The reader drops a byte order mark (harmless) and a trailing comma (makes the file invalid).
    skipped_bytes = F.max("file_size") - (F.sum(F.octet_length("content") + 1) - 1)
    outlines = fragments.groupBy("file_name").agg(
        F.when(
            skipped_bytes.isin(0, 3), F.array_join(sorted_tokens["shown"], ",")
        ).alias("outline"),
        F.max(F.xxhash64("file_size", "changed_at")).alias("version"),
    )
    parsed_files = materialize(
        with_columns_once(
            file_dates.join(outlines, "file_name", "left"),
            document=parse_json_strict("outline", LIST_DOCUMENT),
            # A corrected file gets new ids, so that its date is reindexed.
            file_id=F.expr(
                "shiftleft(shiftrightunsigned(xxhash64(file_name, version), 33), 32)"
            ),
        ).drop("outline")
    )
    header = F.nvl(F.to_json(f"document.{HEADER}"), F.lit("null")).alias("header")
    exploded_arrays = F.posexplode(
        F.array(*(f"document.{name}" for name in LIST_ARRAYS))
    )
    elements_json = F.coalesce(
        F.concat(F.lit("["), "content", F.lit("]")), F.to_json(F.array("entry"))
    )
    array_name = F.lit(list(LIST_ARRAYS))[F.col("array_no")]
    chunks = (
        parsed_files.select(
            "file_name",
            "file_id",
            "list_date",
            header,
            exploded_arrays.alias("array_no", "all"),
        )
        .select("*", F.posexplode("all").alias("entry_no", "entry"))
        .join(fragments.where("is_run"), ["file_name", "entry"], "left")
        .select(
            F.expr(
                "file_id + shiftleft(bigint(array_no + 1), 29) + entry_no AS file_id"
            ),
            "list_date",
            F.format_string(
                f'{{"{HEADER}":%s,"%s":%s}}', "header", array_name, elements_json
            ).alias("body"),
        )
    )
    header_document = F.when(
        F.isnull("document"), F.format_string("%s is no JSON object", "file_name")
    )
    header_document = header_document.otherwise(
        F.format_string(f'{{"{HEADER}":%s}}', header)
    )
    return chunks.union(parsed_files.select("file_id", "list_date", header_document))


def _compact_block_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge runs of array elements and number the resulting fragments within each file block."""
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    fragments = (
        (*block_key, position, *fragment)
        for block_key, block_rows in groupby(rows, itemgetter(slice(-1)))
        for position, fragment in enumerate(
            _merge_element_runs(map(itemgetter(-1), block_rows))
        )
    )
    column_names = [
        "file_name",
        "file_size",
        "changed_at",
        "block",
        "place",
        "is_run",
        "content",
    ]
    for output_rows in batched(fragments, 100):
        yield pa.record_batch(list(zip(*output_rows)), column_names)


def _merge_element_runs(fragments: Iterable[bytes]) -> Iterator[tuple[bool, bytes]]:
    run: list[bytes] = []
    for fragment in fragments:
        is_element = (
            _STRING_ELEMENT.fullmatch(fragment.decode("latin-1"))
            or run
            and fragment == b"null"
        )
        if run and (not is_element or len(run) == ENTRIES_PER_DOCUMENT):
            yield True, b",".join(run)
            run = []
        if is_element:
            run.append(fragment)
        else:
            yield False, fragment
    if run:
        yield True, b",".join(run)
