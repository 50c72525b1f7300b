"""Cutting decoded CSV text into its records, so that many tasks can read one member."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

# Delimiters tried, in order of preference on a tie.
DELIMITERS = (";", ",", "\t", "|")

# Text of one landed piece. Each piece is read by one task.
PIECE_BYTES = 64 * 1024 * 1024
# A quote that is never closed would otherwise gather the rest of the file.
LONGEST_RECORD = 64 * 1024 * 1024


class EndlessRecord(ValueError):
    """A quoted value runs on beyond the longest record allowed."""


def delimiter_of(header: str) -> str:
    """The delimiter that occurs most often in a header line; ties go to the earlier one in ``DELIMITERS``."""
    return max(DELIMITERS, key=header.count)


def header_fields(header: str, delimiter: str) -> list[str]:
    """Field names of a header record split by ``delimiter`` with ``"`` quoting."""
    return next(csv.reader(io.StringIO(header, newline=""), delimiter=delimiter, quotechar='"'), [])


class RecordCutter:
    """Finds where records end in text that arrives in chunks.

    A line end inside a quoted value ends no record. A value is quoted if it starts with
    a quote; quotes further inside a plain value are ordinary characters. Lines end in
    LF, CR LF, or in CR alone where the first line does.
    """

    def __init__(self) -> None:
        self.delimiter: str | None = None
        self.line_end = "\n"
        self.rest = ""
        self.open: list[str] = []
        self.open_size = 0

    def _learn_dialect(self, final: bool) -> bool:
        """Take delimiter and line end from the first line; False while more text is needed."""
        first = re.search("\r\n|\r(?!\\Z)|\n", self.rest)
        if first is None and not final:
            return False
        self.line_end = "\r" if first and first[0] == "\r" else "\n"
        self.delimiter = delimiter_of(self.rest[: first.start()] if first else self.rest)
        split = re.escape(self.delimiter) + self.line_end
        value = f'(?:"(?:[^"]++|"")*+"[^{split}]*+|(?!")[^{split}]*+)'
        more = f"(?:{re.escape(self.delimiter)}{value})*+"
        self.whole = re.compile(value + more).fullmatch
        # The rest of a record whose first lines ended inside a quoted value.
        self.closing = re.compile(f'(?:[^"]++|"")*+"[^{split}]*+{more}').fullmatch
        return True

    def records(self, text: str, final: bool = False) -> Iterator[str]:
        """The records that end in ``text``, without their line ends; blank lines are no records."""
        self.rest += text
        if self.delimiter is None and not self._learn_dialect(final):
            return
        *lines, self.rest = self.rest.split(self.line_end)
        if final:
            lines.append(self.rest)
            self.rest = ""
        for line in lines:
            ends = self.closing if self.open else self.whole
            closed = not self.open if '"' not in line else ends(line) is not None
            if closed and not self.open:
                record = line
            else:
                self.open.append(line)
                self.open_size += len(line) + 1
                if self.open_size > LONGEST_RECORD:
                    raise EndlessRecord("a quoted value does not end")
                if not closed:
                    continue
                record = self._joined()
            if record.endswith("\r"):
                record = record[:-1]
            if record and (self.delimiter in record or not record.isspace()):
                yield record
        if final and self.open:
            yield self._joined()

    def _joined(self) -> str:
        record = self.line_end.join(self.open)
        self.open, self.open_size = [], 0
        return record


class PieceWriter:
    """Writes numbered records as UTF-8 CSV pieces of bounded size.

    The header is kept aside as record 0. Every other record gets its number as first
    value, so rows keep their place in the file, whichever task reads them.
    """

    def __init__(self, open_piece: Callable[[int], BinaryIO], piece_bytes: int = PIECE_BYTES) -> None:
        self.open_piece, self.piece_bytes = open_piece, piece_bytes
        self.cutter = RecordCutter()
        self.header: str | None = None
        self.count, self.pieces, self.written = 0, 0, 0
        self.sink: BinaryIO | None = None

    def write(self, text: str, final: bool = False) -> None:
        numbered, size = [], 0
        for record in self.cutter.records(text, final):
            if self.header is None:
                self.header = record
                continue
            self.count += 1
            numbered.append(f"{self.count}{self.cutter.delimiter}{record}\n")
            size += len(record)
            if size >= self.piece_bytes:
                self._flush(numbered)
                numbered, size = [], 0
        self._flush(numbered)

    def _flush(self, numbered: list[str]) -> None:
        if not numbered:
            return
        if self.sink is None:
            self.sink, self.written = self.open_piece(self.pieces), 0
            self.pieces += 1
        self.written += self.sink.write("".join(numbered).encode("utf-8")) or 0
        if self.written >= self.piece_bytes:
            self.close()

    def close(self) -> None:
        if self.sink is not None:
            self.sink.close()
            self.sink = None
