"""List, read and write the files of a CSV directory on a file system.

Readers and writers share one ``CsvDirectory``, so both identify a file by the same logical path, as
defined in ``csv_layout``, regardless of its physical subfolder name.

A CSV file is stored either as a plain file or as a directory of the same name containing numbered
part files, each with the header. This module and Spark's own CSV reader accept both.

Files are never modified or deleted. To replace a report, a job first commits a mapping from the old
file to its successor, and then publishes the successor. The mapping takes effect only once the
successor exists, so readers always see exactly one of the two versions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    substring_index,
)

from liftledger.columns import DATASETS, EXPERIMENT
from liftledger.functions.dates import Day, in_range
from liftledger.operators.ordering import with_row_number
from liftledger.scaling import broadcast_if_small, checkpoint
from liftledger.session import run_concurrently
from liftledger.sources.csv_folder import CsvFolder, filter_valid_lines
from liftledger.sources.csv_layout import REPORTS, parse_report_path
from liftledger.sources.files import (
    CommitLog,
    absolute_path,
    list_data_files,
    publish,
    read_lines,
    staging_folder,
)
from liftledger.sources.schemas import DAILY_SCHEMAS, INPUT_SCHEMAS, SchemaError
from liftledger.sources.tables import local_frame

LINES_PER_PART = 1_000_000
KINDS = (*DATASETS, REPORTS)
# A successor whose path already exists is stored at that path in a numbered subfolder of this one.
REVISIONS = "_notes/revisions"

_FILES_PER_THREAD = 32
_PART_SUFFIX = re.compile(r"(?<=\.csv)/part-[^/]*\Z")
_REVISION_PREFIX = re.compile(rf"\A{REVISIONS}/\d+/")
_FILES = {
    "file_id": "bigint",
    "path": "string",
    "location": "string",
    "name": "string",
    "parts": "array<string>",
}


def below(*kinds: str) -> Column:
    """Return a predicate for files in the given kinds' subfolders, including misnamed files."""
    return substring_index("path", "/", 1).isin(*kinds)


@dataclass(frozen=True)
class FolderLayout:
    """Mapping from each file kind to its physical subfolder."""

    subfolders: Mapping[str, str]

    def __post_init__(self) -> None:
        if set(self.subfolders) != set(KINDS):
            raise ValueError(f"a subfolder must hold one of {', '.join(KINDS)}")
        names = self.subfolders.values()
        if len(set(names)) < len(KINDS) or not all(
            re.fullmatch("[^_./][^/]*", n) for n in names
        ):
            raise ValueError(
                f"each kind needs a visible subfolder of its own, not {[*names]}"
            )

    def stored(self, location: str) -> str:
        """Convert a logical location, which starts with the file kind, to its physical path."""
        kind, slash, rest = location.partition("/")
        return self.subfolders.get(kind, kind) + slash + rest

    def logical(self, stored: str) -> str:
        """Convert a physical path to its logical location.

        A subfolder named after a kind also maps to that kind, unless it is assigned to another.
        """
        subfolder, slash, rest = stored.partition("/")
        kind_by_subfolder = {name: kind for kind, name in self.subfolders.items()}
        return kind_by_subfolder.get(subfolder, subfolder) + slash + rest


class CsvDirectory:
    """The CSV directory at ``root``. Concurrent writers are not supported.

    ``folders`` maps custom subfolder names to file kinds, e.g. ``{"Ads": "ad"}``. The first write
    persists this mapping in the directory, so later jobs can omit it. Files are written in parallel
    as directories of part files, or by a single task each if ``plain_files`` is set.

    A file's *location* is its logical path, prefixed with its revision folder if it is a revision.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folders: Mapping[str, str] | None = None,
        plain_files: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.plain_files = plain_files
        self._journal = CommitLog(spark, f"{root}/_notes/changes")
        overrides = {kind: name for name, kind in (folders or {}).items()}
        if len(overrides) < len(folders or {}):
            raise ValueError("two subfolders cannot hold the same kind of file")
        saved_subfolders = self._journal.read().get(
            "subfolders", dict(zip(KINDS, KINDS))
        )
        self.layout = FolderLayout(saved_subfolders | overrides)

    def paths(self) -> set[str]:
        """Return the logical paths of all files without reading them."""
        return {_REVISION_PREFIX.sub("", location) for location in self._files()}

    def superseded(self) -> list[str]:
        """Return the physical paths of superseded reports, relative to ``root``."""
        files = self._files()
        return sorted(
            _strip_part_suffix(files[old][0]) for old in self._successors(files)
        )

    def listing(self) -> DataFrame:
        """List the active files with their path metadata and ``name`` relative to ``root``."""
        files = self._files()
        active_locations = sorted(files.keys() - self._successors(files).keys())
        rows = [
            (
                file_id,
                _REVISION_PREFIX.sub("", loc),
                loc,
                _strip_part_suffix(files[loc][0]),
                files[loc],
            )
            for file_id, loc in enumerate(active_locations)
        ]
        return local_frame(self.spark, rows, _FILES).withColumns(
            parse_report_path("path")
        )

    def read(self, condition: Column | str = "true") -> CsvFolder:
        """Read the active files. ``condition`` filters the ``listing`` before any is opened."""
        spark = self.spark
        part_col = explode("parts").alias("part")
        parts = (
            self.listing()
            .filter(condition)
            .select("file_id", "path", "location", part_col)
        )
        if not (part_paths := [f"{self.root}/{row.part}" for row in parts.collect()]):
            empty_dfs = (
                local_frame(spark, [], INPUT_SCHEMAS[name])
                for name in ("csv_files", "csv_lines")
            )
            return CsvFolder.of(*empty_dfs)
        return _read_parts(
            parts, read_lines(spark, part_paths), absolute_path(spark, self.root)
        )

    def write(self, files: DataFrame, lines: DataFrame) -> dict:
        """Write files with any mix of schemas in one job, and return each ``file_id``'s location.

        ``files`` holds each file's file_id, path, header and line ``count``. ``lines`` holds
        file_id, line and the sort key line_id. A file is renamed to its final path only once it is
        complete, and that path must not already exist.

        For reports, ``files`` may include a nullable ``replaces`` column with the location to
        supersede. If it does, a path conflict creates a revision instead of raising an error.
        """
        num_parts_sql = (
            "1L" if self.plain_files else f"greatest(ceil(count / {LINES_PER_PART}), 1)"
        )
        plan_cols = {
            "target": monotonically_increasing_id(),
            "parts": expr(num_parts_sql),
        }
        files = checkpoint(files.withColumns(plan_cols))
        planned_files = sorted(
            files.drop("header").collect(), key=lambda file: (file.path, file.file_id)
        )
        existing_files = self._files()
        locations = _allocate_locations(planned_files, existing_files)
        replacements = [file for file in planned_files if file.asDict().get("replaces")]
        successors = {file.replaces: locations[file.file_id] for file in replacements}
        if not planned_files:
            self._note(self._successors(existing_files))
            return {}
        with staging_folder(self.spark, self.root) as staging_dir:
            staged_parts = _write_parts(files, lines, planned_files, staging_dir)
            self._note(self._successors(existing_files) | successors)
            moves = [
                (staged_parts[file.target], locations[file.file_id])
                for file in planned_files
            ]

            def publish_chunk(start: int) -> None:
                for parts, location in moves[start : start + _FILES_PER_THREAD]:
                    self._publish(parts, f"{self.root}/{self.layout.stored(location)}")

            run_concurrently(
                self.spark, publish_chunk, range(0, len(moves), _FILES_PER_THREAD)
            )
        return locations

    def _files(self) -> dict[str, list[str]]:
        """Map each location to its part files. Raise if two CSV files share a location."""
        revisions = list_data_files(self.spark, f"{self.root}/{REVISIONS}")
        parts_by_location, names = defaultdict(list), {}
        for part in [
            *list_data_files(self.spark, self.root),
            *(f"{REVISIONS}/{p}" for p in revisions),
        ]:
            name = _strip_part_suffix(part)
            location = self.layout.logical(name)
            if names.setdefault(location, name) != name and name.endswith(".csv"):
                raise FileExistsError(
                    f"{names[location]} and {name} are two files for {location}"
                )
            parts_by_location[location].append(part)
        return dict(parts_by_location)

    def _successors(self, existing: Collection[str]) -> dict[str, str]:
        """Map each superseded file to the next existing file in its replacement chain."""
        recorded = self._journal.read().get("successors", {})
        resolved = {}
        for old, new in recorded.items():
            visited = {old}
            while new not in existing and new in recorded and new not in visited:
                visited.add(new)
                new = recorded[new]
            if old in existing and new in existing:
                resolved[old] = new
        return resolved

    def _note(self, successors: Mapping[str, str]) -> None:
        entry = {"subfolders": self.layout.subfolders, "successors": successors}
        if entry != self._journal.read():
            self._journal.commit(entry)

    def _publish(self, parts: Sequence[str], path: str) -> None:
        if self.plain_files:
            publish(self.spark, parts[0], path)
            return
        parts_dir = parts[0].rpartition("/")[0]
        for index, part in enumerate(parts):
            publish(self.spark, part, f"{parts_dir}/part-{index:05d}.csv")
        publish(self.spark, parts_dir, path)


def read_daily_csv(
    directory: CsvDirectory,
    dataset: str,
    start: Day,
    end: Day | None = None,
    skip_bad: bool = False,
) -> DataFrame:
    """Read a daily dataset as typed rows. An invalid header raises, or warns with ``skip_bad``."""
    folder = directory.read(
        (col("dataset") == dataset) & in_range("file_date", start, end)
    )
    unusable_paths = [file.path for file in folder.listing if file.problem]
    if unusable_paths and not skip_bad:
        raise SchemaError(
            f"these files lack the right header: {', '.join(unusable_paths)}"
        )
    folder.require_usable(dataset)
    return filter_valid_lines(folder.daily_lines(dataset)).select(
        *DAILY_SCHEMAS[dataset]
    )


def read_cohort_reports(
    directory: CsvDirectory, experiment: int | None = None
) -> CsvFolder:
    """Read the cohort reports for one or all experiments without opening other files."""
    is_report = below(REPORTS)
    return directory.read(
        is_report if experiment is None else is_report & (col(EXPERIMENT) == experiment)
    )


def _strip_part_suffix(part: str) -> str:
    return _PART_SUFFIX.sub("", part)


def _read_parts(parts: DataFrame, text: DataFrame, root: str) -> CsvFolder:
    """Split part files into headers and data lines, checkpointing to keep line IDs stable."""
    text = checkpoint(
        text.selectExpr(
            "monotonically_increasing_id() AS line_id",
            "value AS line",
            "_metadata.file_path AS source",
            "_metadata.file_block_start = 0 AS in_first_block",
        )
    )
    uri_path_sql = "regexp_replace(source, '^[^/]*(//[^/]*)?', '')"
    part_sql = f"substr(url_decode(replace({uri_path_sql}, '+', '%2B')), {len(root.rstrip('/')) + 2})"
    headers = (
        text.filter("in_first_block")
        .groupBy("source")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line", "line_id").alias("header"),
        )
        .withColumn("part", expr(part_sql))
    )
    part_headers = checkpoint(parts.join(headers, "part", "left"))
    # If a file's parts have mismatched headers, blank its header to mark it as unusable.
    files = part_headers.groupBy("file_id", "path", "location").agg(
        expr("if(min(header) < max(header), '', min(header)) AS header")
    )
    sources = broadcast_if_small(
        part_headers.select("source", "file_id", "header_id"), stored=True
    )
    lines = text.join(sources, "source").filter("line_id != header_id")
    return CsvFolder.of(files, lines.select(*INPUT_SCHEMAS["csv_lines"]))


def _allocate_locations(
    planned_files: Sequence[Row], existing: Collection[str]
) -> dict:
    used_locations, locations = set(existing), {}
    for file in planned_files:
        if any(
            not name or name.startswith(("_", ".")) for name in file.path.split("/")
        ):
            raise ValueError(f"{file.path!r} is not a visible path within the folder")
        location, revision_counter = file.path, count(1)
        if location in used_locations and "replaces" not in file:
            raise FileExistsError(f"there already is a file for {location}")
        while location in used_locations or location == file.asDict().get("replaces"):
            location = f"{REVISIONS}/{next(revision_counter)}/{file.path}"
        used_locations.add(location)
        locations[file.file_id] = location
    return locations


def _write_parts(
    files: DataFrame, lines: DataFrame, planned_files: Sequence[Row], staging_dir: str
) -> dict[int, list[str]]:
    """Stage all part files and return the ordered part paths for each ``target``."""
    spark = lines.sparkSession
    targets = broadcast_if_small(
        files.select("file_id", "target", "parts"), stored=True
    )
    target_lines = lines.select("file_id", "line_id", "line").join(targets, "file_id")
    data_lines = target_lines.filter("parts = 1").selectExpr(
        "target", "0L AS part", "line_id", "line"
    )
    if any(file.parts > 1 for file in planned_files):
        numbered_lines = with_row_number(
            target_lines.filter("parts > 1"), ["target"], ["line_id"]
        )
        part_sql = f"(position - 1) div {LINES_PER_PART}"
        data_lines = data_lines.union(
            numbered_lines.selectExpr("target", part_sql, "line_id", "line")
        )
    headers = files.selectExpr(
        "target",
        "explode(sequence(0, parts - 1)) AS part",
        "NULL AS line_id",
        "header AS line",
    )
    num_full_parts = sum(file["count"] for file in planned_files) // LINES_PER_PART
    (
        headers.unionByName(data_lines)
        .repartition(
            max(spark.sparkContext.defaultParallelism, num_full_parts), "target", "part"
        )
        .sortWithinPartitions("target", "part", "line_id")
        .drop("line_id")
        .write.partitionBy("target", "part")
        .text(f"{staging_dir}/parts")
    )

    def parse_partition_values(path: str) -> list[int]:
        return [int(folder.partition("=")[2]) for folder in path.split("/")[:2]]

    parts_by_target = defaultdict(list)
    for path in sorted(
        list_data_files(spark, f"{staging_dir}/parts"), key=parse_partition_values
    ):
        parts_by_target[parse_partition_values(path)[0]].append(
            f"{staging_dir}/parts/{path}"
        )
    return parts_by_target
