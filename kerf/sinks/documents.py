"""Writing documents to a collection.

Documents arrive as JSON text in a ``doc`` column.  Offline the collection
is a folder of JSON lines.  A database connector (for example
``format("mongodb")`` with ``connection.uri``, ``database`` and
``collection`` options) writes typed rows, so the caller gives the document
schema and the text is parsed into columns before the write; the write is a
bulk, per-partition operation done by the connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerf.sinks.files import write_json_lines


def write_documents(docs: DataFrame, target: str | None = None, fmt: str = "jsonl",
                    options: dict[str, str] | None = None, schema: T.StructType | str | None = None,
                    mode: str = "append") -> None:
    """Append one document per row of ``docs`` (text column ``doc``).

    ``fmt="jsonl"`` writes JSON lines under ``target``.  Any other format is
    handed to ``DataFrameWriter.format(fmt)`` with ``options`` after the
    text is parsed with ``schema`` (required there) into columns beside the
    other ones of ``docs``; ``target`` is passed as the save path when given.
    """
    if fmt == "jsonl":
        if target is None:
            raise ValueError("a target folder is required for JSON lines")
        write_json_lines(docs, target, mode=mode)
        return
    if schema is None:
        raise ValueError(f"format {fmt!r} writes typed rows: give the document schema")
    others = [c for c in docs.columns if c != "doc"]
    typed = docs.select(*others, F.from_json("doc", schema).alias("_d")).select(*others, "_d.*")
    w = typed.write.format(fmt).mode(mode).options(**(options or {}))
    if target is None:
        w.save()
    else:
        w.save(target)
