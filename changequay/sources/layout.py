"""Directory layout of landed files: ``<base>/<job id>/tableName=<table>/dt=<date>/<name>.csv``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from changequay.functions.text import percent_decode
from changequay.model import DATE, TABLE

SOURCE_LEVELS = ("source_name", "source_schema")
"""Optional partition levels above the table, for the source database and schema."""

_ESCAPED_BY_SPARK = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{},]")


@dataclass(frozen=True)
class JobFolders:
    """Paths used by a job run. Checkpoints are scoped to the topic, and landed data to the job id."""

    base: str
    topic: str
    job_id: str

    def __post_init__(self) -> None:
        if not self.base:
            raise ValueError("the base folder must not be empty")
        for label, name in (("topic", self.topic), ("job id", self.job_id)):
            if name.strip() in ("", ".", "..") or "/" in name:
                raise ValueError(
                    f"the {label} must be a non-empty folder name, found {name!r}"
                )
        if self.job_id == self.topic:
            raise ValueError(
                "the job id must differ from the topic, or progress would be kept among the data"
            )
        object.__setattr__(self, "base", self.base.rstrip("/"))

    @property
    def output(self) -> str:
        """Output path for the landed tables."""
        return f"{self.base}/{self.job_id}"

    @property
    def checkpoint(self) -> str:
        """Checkpoint path for the topic, shared by all job ids."""
        return f"{self.base}/{self.topic}/checkpoint"

    @property
    def quarantine(self) -> str:
        """Quarantine path for the topic's rejected messages."""
        return f"{self.base}/{self.topic}/quarantine"

    @property
    def offsets(self) -> str:
        """Ledger path for the offset ranges each batch consumed from the topic."""
        return f"{self.base}/{self.topic}/offsets"


def level_folder(level: str, value: str) -> str:
    """Return the ``level=value`` directory name, escaped the way Spark escapes partition values."""
    return f"{level}=" + _ESCAPED_BY_SPARK.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )


def table_folder(table: str) -> str:
    """Return the partition directory name for a table."""
    return level_folder(TABLE, table)


@dataclass(frozen=True)
class LandedFiles:
    """A selection of files under a base directory. Filters set to ``None`` match everything.

    The selection becomes a glob pattern, so other directories are neither listed nor read. ``dates`` is an
    inclusive date range, and ``outer_levels`` names the partition levels between job id and table.
    """

    base: str
    job_id: str | None = None
    table: str | None = None
    dates: tuple[date, date] | None = None
    outer_levels: Sequence[str] = ()

    @property
    def pattern(self) -> str:
        """Glob pattern matching the selected directories."""
        parts = [
            _escape_glob(self.base.rstrip("/")),
            "*" if self.job_id is None else _escape_glob(self.job_id),
            *(f"{level}=*" for level in self.outer_levels),
            (
                f"{TABLE}=*"
                if self.table is None
                else _escape_glob(table_folder(self.table))
            ),
        ]
        if self.dates is not None:
            parts.append(f"{DATE}={{{','.join(self._days())}}}")
        return "/".join(parts)

    @property
    def levels(self) -> list[str]:
        """Regular expressions matching the selection, one per directory level under the base."""
        return [
            ".*" if self.job_id is None else re.escape(self.job_id),
            *(f"{level}=.*" for level in self.outer_levels),
            (
                f"{TABLE}=.*"
                if self.table is None
                else re.escape(table_folder(self.table))
            ),
            *([] if self.dates is None else [f"{DATE}=({'|'.join(self._days())})"]),
        ]

    def _days(self) -> list[str]:
        start_date, end_date = self.dates
        return [
            (start_date + timedelta(days=n)).isoformat()
            for n in range((end_date - start_date).days + 1)
        ]

    def below_base(self, uri: Column) -> Column:
        """Return a landed file's URI relative to the base, starting at the job id and still percent-encoded."""
        return F.substring_index(uri, "/", -(4 + len(self.outer_levels)))


def is_landed(file_path: Column, outer_levels: Sequence[str] = ()) -> Column:
    """Check whether a relative path matches the landing layout. Any other file is an orphan from a failed write."""
    partition_regex = "".join(
        f"/{level}=[^/]*" for level in (*outer_levels, TABLE, DATE)
    )
    return file_path.rlike(rf"\A[^/]+{partition_regex}/[^/]+\.csv\z")


def parse_partition_values(
    file_path: Column, outer_levels: Sequence[str] = ()
) -> dict[str, Column]:
    """Extract ``job_id`` and the partition values from a relative path.

    Partition values are null for orphan files. The date is also null if its value is not a valid date.
    """
    parts = F.when(is_landed(file_path, outer_levels), F.split(file_path, "/"))
    values = {
        level: percent_decode(F.substr(parts[depth], F.lit(len(level) + 2)))
        for depth, level in enumerate((*outer_levels, TABLE, DATE), start=1)
    }
    partition_date = F.when(
        values[DATE].rlike(r"\A\d{4}-\d\d-\d\d\z"), values[DATE].try_cast("date")
    )
    return {
        "job_id": F.substring_index(file_path, "/", 1),
        **values,
        DATE: partition_date,
    }


def _escape_glob(text: str) -> str:
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", text)
