"""Storage for published outputs and for scratch tables that truncate lineage."""

from turnpoint.storage.scratch import checkpoint, materialize, scratch_folder
from turnpoint.storage.store import Store

__all__ = ["Store", "checkpoint", "materialize", "scratch_folder"]
