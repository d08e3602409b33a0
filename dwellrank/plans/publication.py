"""Load published lists directly from storage, without needing their catalog table or model in the session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, split
from pyspark.sql.types import StructType

from dwellrank.errors import IncompletePublicationError
from dwellrank.sources.catalog import Release
from dwellrank.sources.files import Location

_MANIFEST = "_published.json"


@dataclass(frozen=True)
class Publication:
    """A published release of the lists, with a manifest recording its target date, schema and files."""

    folder: Location
    target_dt: str
    schema: StructType
    n_rows: int

    @staticmethod
    def record(release: Release, target_dt: str) -> None:
        """Write the manifest that marks a release as published. Staged releases have none and are never loaded."""
        if not (release.folder / _MANIFEST).exists():
            metadata = {
                "schema": release.schema.jsonValue(),
                "n_rows": release.n_rows,
                "files": release.folder.sizes(),
            }
            (release.folder / _MANIFEST).write_json(
                {"target_dt": target_dt, **metadata}
            )

    @classmethod
    def latest(cls, releases: Location) -> Publication:
        """Return the latest publication in ``<table>_releases``. If it is corrupt, raise instead of falling back."""
        published = (
            releases / name
            for name in reversed(releases.names())
            if (releases / name / _MANIFEST).exists()
        )
        if (folder := next(published, None)) is None:
            raise IncompletePublicationError(
                f"nothing has been published at {releases.path}"
            )
        manifest = (folder / _MANIFEST).read_json()
        actual_sizes = folder.sizes()
        if corrupt := [
            name
            for name, size in manifest["files"].items()
            if actual_sizes.get(name) != size
        ]:
            raise IncompletePublicationError(
                f"files of {folder.path} are missing or cut short, such as {corrupt[0]}"
            )
        return cls(
            folder,
            manifest["target_dt"],
            StructType.fromJson(manifest["schema"]),
            manifest["n_rows"],
        )

    def restore(self, table: str) -> DataFrame:
        """Register the lists as a table in this session's catalog and return its rows. No files are copied."""
        folder = Location(self.folder.spark, self.folder.qualified())
        return Release(table, folder, "orc", self.schema, self.n_rows).publish()


def list_entries(lists: DataFrame) -> DataFrame:
    """Explode published lists into ``(userid, list_pos, brand_cd, score, status)``, one ``listed`` row per entry.

    A list that is ``empty``, or ``misaligned`` because a brand id contains a comma, yields one row at position 0.
    """
    status = "CASE WHEN score = '' THEN 'empty' WHEN size(brands) <> size(scores) THEN 'misaligned' ELSE 'listed' END"
    return (
        lists.withColumns(
            {"brands": split("brand", ","), "scores": split("score", ",")}
        )
        .withColumn("status", expr(status))
        .selectExpr(
            "userid",
            "status",
            "posexplode_outer(if(status = 'listed', arrays_zip(brands, scores), NULL))",
        )
        .selectExpr(
            "userid",
            "coalesce(pos + 1, 0)",
            "col.brands",
            "double(col.scores)",
            "status",
        )
        .toDF("userid", "list_pos", "brand_cd", "score", "status")
    )
