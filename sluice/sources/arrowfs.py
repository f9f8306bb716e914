"""File-system access from executor tasks through pyarrow.

Used where bytes must move file to file (copies, joining ordered parts)
without passing through Spark rows.  Local paths and ``file:`` URIs map to
the local file system; other URIs are opened by scheme and authority, with
the path passed unencoded, so names with spaces or ``%`` work.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle

# Executor tasks receive these functions by value, so workers need only
# pyspark and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_URI = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(/.*)?$")


def open_fs(path: str):
    """``(filesystem, path_in_filesystem)`` for a path or URI."""
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        p = path[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
        return pafs.LocalFileSystem(), p
    m = _URI.match(path)
    if not m:
        return pafs.LocalFileSystem(), path
    scheme, authority, rest = m.group(1), m.group(2), m.group(3) or "/"
    filesystem, _ = pafs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, rest


def is_there(path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    from pyarrow import fs as pafs
    store, place = open_fs(path)
    return store.get_file_info(place).type != pafs.FileType.NotFound


def copy_bytes(sources: list[str], target: str, chunk: int = 1 << 22) -> None:
    """Write the bytes of ``sources``, in order, to ``target`` (no codec)."""
    tfs, tpath = open_fs(target)
    with tfs.open_output_stream(tpath, compression=None) as out:
        for src in sources:
            sfs, spath = open_fs(src)
            with sfs.open_input_stream(spath, compression=None) as inp:
                while True:
                    buf = inp.read(chunk)
                    if not buf:
                        break
                    out.write(buf)
