"""Read the lines that start within a byte range of a text file, in any encoding."""

import codecs

import pyarrow as pa

from barmill.functions.cells import BYTE_ORDER_MARK

_SEARCH_BYTES = 4096


class TextFile:
    """Byte-range reader for an open file. Reads raw bytes regardless of file name or size."""

    def __init__(self, file: pa.NativeFile, size: int, codec: str):
        self._file, self._size = file, size
        if codec in ("utf-16", "utf-32"):
            big_endian_bom = (
                codecs.BOM_UTF16_BE if codec == "utf-16" else codecs.BOM_UTF32_BE
            )
            codec += "-be" if self._bytes(0, 4).startswith(big_endian_bom) else "-le"
        self._codec = codec.removesuffix("-sig")
        self._line_feed = "\n".encode(self._codec)

    def block(self, start: int, end: int) -> tuple[str | None, str]:
        """Return the header (first non-empty line) and the data lines starting in ``[start, end)``.

        Raises ``UnicodeError`` if either cannot be decoded.
        """
        header, header_end = self._header()
        block_start, block_end = (
            max(self._line_start(pos), header_end) for pos in (start, end)
        )
        return header, self._bytes(block_start, block_end).decode(self._codec)

    def _header(self) -> tuple[str | None, int]:
        start = 0
        while start < self._size:
            end = self._line_start(start + 1)
            line = (
                self._bytes(start, end)
                .decode(self._codec)
                .removesuffix("\n")
                .removesuffix("\r")
            )
            if line := line if start else line.removeprefix(BYTE_ORDER_MARK):
                return line, end
            start = end
        return None, start

    def _line_start(self, offset: int) -> int:
        """Return the first line start at or after ``offset``, or the file size if there is none."""
        if not 0 < offset < self._size:
            return min(offset, self._size)
        width = len(self._line_feed)
        for start in range((offset - 1) // width * width, self._size, _SEARCH_BYTES):
            chunk = self._bytes(start, start + _SEARCH_BYTES)
            index = -1
            while (index := chunk.find(self._line_feed, index + 1)) >= 0:
                if index % width == 0:
                    return start + index + width
        return self._size

    def _bytes(self, start: int, end: int) -> bytes:
        return self._file.read_at(min(end, self._size) - start, start)
