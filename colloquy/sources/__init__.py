"""Reading and writing forum tables: the raw exports and the versioned store."""

from colloquy.sources.forum import Forum
from colloquy.sources.store import SchemaMismatch, publish, read_raw

__all__ = ["Forum", "SchemaMismatch", "publish", "read_raw"]
