"""Storage location and table layout settings for a deployment."""

import os
import re
from dataclasses import dataclass
from typing import Any, Self


@dataclass(frozen=True)
class Settings:
    """Lakehouse settings. Shard settings apply only at table creation; existing tables keep their layout.

    Attributes:
        root: Shared folder that holds the tables, stream checkpoints and job state.
        env: Name of the environment, such as dev, test or prod.
        catalog: Spark catalog of the database.
        database: Name of the database; `wristband_<env>` if empty.
        max_files_per_trigger: Maximum number of files per micro-batch; None reads all available files.
        shard_ids: Number of consecutive ids per shard, for tables sharded by id.
        shard_days: Number of days per shard, for tables sharded by time.
    """

    root: str
    env: str = "dev"
    catalog: str = "spark_catalog"
    database: str = ""
    max_files_per_trigger: int | None = 1000
    shard_ids: int = 100_000
    shard_days: int = 1

    def __post_init__(self) -> None:
        for name in (self.env, self.catalog, self.database_name):
            if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
                raise ValueError(f"{name!r} is not a plain SQL name")
        if self.shard_ids < 1 or self.shard_days < 1:
            raise ValueError("shard_ids and shard_days must be at least 1")

    @classmethod
    def from_environment(cls, **overrides: Any) -> Self:
        """Load settings from PULSELAKE_ROOT, _ENV, _CATALOG and _DATABASE, then apply non-None `overrides`."""
        env_values = {
            name: os.environ.get(f"PULSELAKE_{name.upper()}")
            for name in ("root", "env", "catalog", "database")
        }
        values = {
            name: value
            for name, value in [*env_values.items(), *overrides.items()]
            if value is not None
        }
        if "root" not in values:
            raise ValueError("no root folder was given, and PULSELAKE_ROOT is not set")
        return cls(**values)

    @property
    def database_name(self) -> str:
        return self.database or f"wristband_{self.env}"

    @property
    def namespace(self) -> str:
        return f"{self.catalog}.{self.database_name}"

    def folder(self, *parts: str) -> str:
        """Return a path under `<root>/<database_name>`, so that environments can share a root."""
        return "/".join([self.root.rstrip("/"), self.database_name, *parts])
