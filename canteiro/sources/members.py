"""Unpacking CSV members, deciding their encoding and landing them as UTF-8.

Members unpack in parallel, one task per group of members, in fixed-size
chunks: a member is never held whole in memory and never split. Each member
is checked against its declared size and checksum, its encoding is decided
from all of its bytes, and its text is landed as UTF-8 where Spark's CSV reader can
reach it: in pieces that end with a record, so that many tasks can read one member.
"""

from __future__ import annotations

import codecs
import copy
import hashlib
import lzma
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.sources.archives import open_archive, send_few_archives
from canteiro.sources.records import PIECE_BYTES, EndlessRecord, PieceWriter

CHUNK_BYTES = 8 * 1024 * 1024

# What a damaged or unsupported member raises; it concerns that member alone.
UNREADABLE = (zipfile.BadZipFile, OSError, EOFError, zlib.error, lzma.LZMAError, NotImplementedError, RuntimeError)

UTF16_MARKS = (b"\xff\xfe", b"\xfe\xff")
UTF8_MARK = b"\xef\xbb\xbf"

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("caminho", T.StringType()),
        T.StructField("membro", T.StringType()),
        T.StructField("tabela", T.StringType()),
        T.StructField("declarado", T.LongType()),
        T.StructField("extraido", T.LongType()),
        T.StructField("confere", T.BooleanType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("com_bom", T.BooleanType()),
        T.StructField("caracteres", T.LongType()),
        T.StructField("linhas_fisicas", T.LongType()),
        T.StructField("cabecalho_linha", T.StringType()),
        T.StructField("delimitador", T.StringType()),
        T.StructField("arquivo", T.StringType()),
        T.StructField("erro", T.StringType()),
    ]
)


def encoding_of(first_bytes: bytes, valid_utf8: bool, has_c1: bool) -> str:
    """utf-16 with a UTF-16 mark; else utf-8 if valid; else latin-1 if no byte
    in 0x80-0x9F; else cp1252."""
    if first_bytes[:2] in UTF16_MARKS:
        return "utf-16"
    if valid_utf8:
        return "utf-8"
    if not has_c1:
        return "latin-1"
    return "cp1252"


_C1 = bytes(range(0x80, 0xA0))


def _scan(open_member) -> dict:
    """One pass over the raw bytes: size, checksum, UTF-8 validity, C1 bytes."""
    size, crc, head = 0, 0, b""
    utf8 = codecs.getincrementaldecoder("utf-8-sig")("strict")
    valid, has_c1 = True, False
    with open_member() as raw:
        while True:
            chunk = raw.read(CHUNK_BYTES)
            if not chunk:
                break
            if len(head) < 4:
                head = (head + chunk)[:4]
            size += len(chunk)
            crc = zlib.crc32(chunk, crc)
            if not has_c1 and chunk.translate(None, _C1) != chunk:
                has_c1 = True
            if valid:
                try:
                    utf8.decode(chunk)
                except UnicodeDecodeError:
                    valid = False
    if valid:
        try:
            utf8.decode(b"", final=True)
        except UnicodeDecodeError:
            valid = False
    return {"size": size, "crc": crc, "head": head, "valid_utf8": valid, "has_c1": has_c1}


def _decode_to(open_member, encoding: str, writer: PieceWriter) -> tuple[int, int]:
    """Decode the text and write its records; returns code points and CRLF pairs."""
    codec = {"utf-8": "utf-8-sig", "utf-16": "utf-16"}.get(encoding, encoding)
    errors = "replace" if encoding == "cp1252" else "strict"
    decoder = codecs.getincrementaldecoder(codec)(errors)
    chars, crlf, pending_cr, final = 0, 0, False, False
    with open_member() as raw:
        while not final:
            chunk = raw.read(CHUNK_BYTES)
            final = not chunk
            text = decoder.decode(chunk, final=final)
            if text:
                chars += len(text)
                crlf += text.count("\r\n") + (1 if pending_cr and text.startswith("\n") else 0)
                pending_cr = text.endswith("\r")
            writer.write(text, final)
    return chars, crlf


def land_members(members: DataFrame, landing: str, tasks: int | None = None, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Unpack, check, decode and land each member (``MEMBER_SCHEMA``).

    ``members`` holds caminho, conteudo (the archive bytes, or NULL for a
    landed file at caminho), membro, tamanho
    and tabela. Each member gets a folder of pieces under ``landing``, which every
    executor and the CSV reader can reach; the job that lands them removes them.
    """
    from pyarrow import fs as pafs

    def land(batches):
        filesystem, root = pafs.FileSystem.from_uri(landing) if "://" in landing else (pafs.LocalFileSystem(), landing)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            out = []
            for caminho, data, membro, declarado, tabela in zip(
                pdf["caminho"], pdf["conteudo"], pdf["membro"], pdf["tamanho"], pdf["tabela"]
            ):
                archive = open_archive(caminho, data)
                info = archive.getinfo(membro)
                # Read without the library's own checksum test, which would hide how much was unpacked.
                unchecked = copy.copy(info)
                del unchecked.CRC

                def opener(archive=archive, info=unchecked):
                    return archive.open(info, "r")

                name = hashlib.sha1(f"{caminho}\0{membro}".encode()).hexdigest()
                # Pieces of an earlier try of this task are written again, with the same names.
                target = f"{root.rstrip('/')}/{name}"
                error = None
                try:
                    scan = _scan(opener)
                    confere = scan["size"] == int(declarado) and scan["crc"] == info.CRC
                    error = None if confere else "extract: size or checksum differs from the directory"
                except UNREADABLE as exc:
                    scan, confere, error = None, False, f"extract: {exc}"
                encoding = chars = crlf = header = delimiter = None
                com_bom = None
                if scan is not None:
                    encoding = encoding_of(scan["head"], scan["valid_utf8"], scan["has_c1"])
                    com_bom = scan["head"][:2] in UTF16_MARKS or scan["head"][:3] == UTF8_MARK
                if error is None:
                    filesystem.create_dir(target, recursive=True)

                    def open_piece(number: int, target=target):
                        return filesystem.open_output_stream(f"{target}/part-{number:05d}.csv")

                    writer = PieceWriter(open_piece, piece_bytes)
                    try:
                        chars, crlf = _decode_to(opener, encoding, writer)
                        header, delimiter = writer.header, writer.cutter.delimiter
                    except EndlessRecord as exc:
                        error = f"csv: {exc}"
                    except (UnicodeDecodeError, *UNREADABLE) as exc:
                        error = f"decode: {exc}"
                    finally:
                        writer.close()
                out.append((
                    caminho, membro, tabela, int(declarado),
                    None if scan is None else scan["size"], confere, encoding, com_bom,
                    chars, crlf, header, delimiter, target if error is None else None, error,
                ))
            yield pd.DataFrame(out, columns=MEMBER_SCHEMA.fieldNames())

    send_few_archives(members.sparkSession)
    spread = members.select("caminho", "conteudo", "membro", "tamanho", "tabela")
    if tasks:
        spread = spread.repartition(tasks, "caminho", "membro")
    return spread.mapInPandas(land, MEMBER_SCHEMA)


def valid_csv_members(archives: DataFrame, listing: DataFrame, checks: DataFrame) -> DataFrame:
    """CSV members of the archives that passed ``checks``, with the archive bytes."""
    valid = checks.where(F.col("valido")).select("caminho")
    members = listing.where(F.col("csv")).select("caminho", "membro", "tamanho", "tabela")
    members = members.join(valid, "caminho", "left_semi")
    return members.join(archives.select("caminho", "conteudo"), "caminho")
