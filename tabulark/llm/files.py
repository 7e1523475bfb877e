"""Files that tasks write next to a Spark table: whole under their final name, or not there at all."""

from __future__ import annotations

import uuid

from pyarrow import fs


def publish(folder: str, name: str, content: bytes) -> str:
    """Write ``content`` to ``folder/name`` by way of a temporary name and return its full path.

    ``folder`` is a path or URI that every executor can reach. A task that is run again, after a
    lost executor or beside a slow one, replaces its file by the same content.
    """
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    unfinished = f"{base}/_{name}.{uuid.uuid4().hex}"
    try:
        with store.open_output_stream(unfinished) as out:
            out.write(content)
        store.move(unfinished, f"{base}/{name}")
    except BaseException:
        if store.get_file_info(unfinished).type != fs.FileType.NotFound:
            store.delete_file(unfinished)
        raise
    return f"{folder}/{name}"


def fetch(folder: str, name: str) -> bytes:
    """The content of ``folder/name`` as :func:`publish` has written it."""
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{base}/{name}") as content:
        return content.read()
