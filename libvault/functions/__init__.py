"""Column expressions shared by the operators. All of them run inside the JVM."""

from libvault.functions.docs import (
    STATUS_DOC_SCHEMA,
    entry_columns,
    identity_value,
    is_valid_json,
    library_statuses,
)
from libvault.functions.paths import (
    FILE_PREFIXES,
    backup_path,
    base_name,
    cluster_dir,
    is_file_value,
)
from libvault.functions.status import count_status, status_norm
from libvault.functions.text import rstrip_ws, strip_ws

__all__ = [
    "STATUS_DOC_SCHEMA", "entry_columns", "identity_value", "is_valid_json",
    "library_statuses", "FILE_PREFIXES", "backup_path", "base_name", "cluster_dir",
    "is_file_value", "count_status", "status_norm", "rstrip_ws", "strip_ws",
]
