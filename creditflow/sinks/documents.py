"""Contract documents, rendered and written by the executors in parallel.

Each task renders its rows and writes every document under a temporary name
before renaming it into place, so a reader sees either the previous document
or the new one, and a retried task simply replaces its files. The folder is given
as a path or a URI of any file system that Arrow reaches (``file:``, ``hdfs://``,
``s3a://``, ``gs://``, ``abfss://``); on a cluster it must be shared. The job
returns a manifest row per document instead of collecting any content.
"""

from __future__ import annotations

import posixpath
import uuid
from base64 import b64encode
from collections.abc import Callable, Iterator
from html import escape

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.policy import DEFAULT_TEMPLATE, ContractTemplate

MANIFEST_SCHEMA = "ID string, file_name string, path string, bytes long, status string"


def opened(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path in it."""
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return arrow_fs.LocalFileSystem(), posixpath.abspath(location)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(location if scheme not in ("s3a", "s3n") else f"s3:{rest}")


def _drawing(width: int, body: str) -> bytes:
    return f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="48">{body}</svg>'.encode()


def letterhead(template: ContractTemplate = DEFAULT_TEMPLATE) -> bytes:
    """A plain logo for lenders that give none: a disc beside the lender's name."""
    return _drawing(320, f'<circle cx="24" cy="24" r="18" fill="#246"/><text x="52" y="31" font-size="22">{escape(template.lender)}</text>')


def printed_signature(template: ContractTemplate = DEFAULT_TEMPLATE) -> bytes:
    """The lender's name in italics over a line, in place of a scanned signature."""
    return _drawing(260, f'<text x="8" y="30" font-size="20" font-style="italic">{escape(template.lender)}</text>'
                         '<path d="M4 38H250" stroke="#000"/>')


def text_renderer(text: str, logo: bytes | None = None, signature: bytes | None = None) -> bytes:
    """Default renderer: the contract as UTF-8 text. The images are placed by
    a layout renderer; plain text has nowhere to put them."""
    return text.encode("utf-8")


def page_renderer(text: str, logo: bytes | None = None, signature: bytes | None = None) -> bytes:
    """The contract as one self-contained HTML page: letterhead with the logo,
    a paragraph per line, and the signature under the text."""
    def picture(data: bytes | None, name: str) -> str:
        kind = "image/svg+xml" if data and data.startswith(b"<svg") else ""
        return f'<img alt="{name}" src="data:{kind};base64,{b64encode(data).decode()}">' if data else ""

    body = "".join(f"<p>{escape(line)}</p>" for line in text.split("\n"))
    return (f'<!DOCTYPE html><html><head><meta charset="utf-8"><title>{escape(text.split(chr(10))[0])}</title></head>'
            f"<body><header>{picture(logo, 'logo')}</header><main>{body}</main>"
            f"<footer>{picture(signature, 'signature')}</footer></body></html>").encode()


def write_documents(contracts: DataFrame, root: str,
                    renderer: Callable[..., bytes] = text_renderer,
                    logo: bytes | None = None, signature: bytes | None = None) -> DataFrame:
    """Render ``contract_text`` of each row and write it at
    ``root/file_name``, replacing an earlier document; returns the manifest
    (lazily: the documents are written when it is evaluated). Rows without a
    file name or text, or whose path would leave ``root``, are listed as
    skipped instead of written."""
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = opened(root)
        made = set()
        for b in batches:
            out = []
            for id_, name, text in zip(b["ID"], b["file_name"], b["contract_text"]):
                path = posixpath.normpath(posixpath.join(folder, name)) if name else None
                if path is None or text is None or not path.startswith(folder.rstrip("/") + "/"):
                    out.append((id_, name, path, 0, "skipped"))
                    continue
                parent = posixpath.dirname(path)
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                data = renderer(text, logo, signature)
                tmp = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
                with store.open_output_stream(tmp) as out_file:
                    out_file.write(data)
                store.move(tmp, path)
                out.append((id_, name, path, len(data), "written"))
            yield pd.DataFrame(out, columns=["ID", "file_name", "path", "bytes", "status"])

    return contracts.select("ID", "file_name", "contract_text").mapInPandas(render, MANIFEST_SCHEMA)


def write_pages(contracts: DataFrame, root: str, logo: bytes | None = None, signature: bytes | None = None) -> DataFrame:
    """``write_documents`` with HTML pages, named for what they are: ``.html`` in place
    of ``.pdf``. Images that are not given are drawn."""
    named = contracts.withColumn("file_name", F.regexp_replace("file_name", r"\.pdf$", ".html"))
    return write_documents(named, root, page_renderer, logo or letterhead(), signature or printed_signature())
