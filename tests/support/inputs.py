"""Builders for annotation XML documents and Level 5 MAT files."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from boxledger.schema import CORNER_COLUMNS


def element(name: str, content) -> str:
    """Return an XML element, or an empty string if `content` is None."""
    return "" if content is None else f"<{name}>{content}</{name}>"


def make_annotation_xml(size=None, *boxes, name: str = "dog") -> str:
    """Build annotation XML with an optional (width, height) and one object per box. A None box omits `bndbox`."""
    objects = (
        element("name", name)
        + element("bndbox", box and "".join(map(element, CORNER_COLUMNS, box)))
        for box in boxes
    )
    size_element = element(
        "size", size and "".join(map(element, ("width", "height"), size))
    )
    return element(
        "annotation",
        size_element + "".join(element("object", content) for content in objects),
    )


class MatWriter:
    """Serialize Level 5 MAT files. Array methods return a function that maps a variable name to the array's bytes."""

    def __init__(
        self, byte_order: str = "<", compress: bool = False, wide_text: bool = False
    ):
        self.order = byte_order
        self.compress = compress
        self.wide_text = wide_text

    def file(self, **variables) -> bytes:
        header = (
            b"MATLAB 5.0 MAT-file".ljust(116)
            + bytes(8)
            + struct.pack(self.order + "HH", 0x0100, 0x4D49)
        )
        arrays = [serialize(name) for name, serialize in variables.items()]
        if self.compress:
            arrays = [
                struct.pack(self.order + "II", 15, len(payload)) + payload
                for payload in map(zlib.compress, arrays)
            ]
        return header + b"".join(arrays)

    def split_list(self, rows) -> bytes:
        """Serialize (path, label) rows as a split list MAT file."""
        paths = self.cells([self.text(path) for path, _ in rows])
        return self.file(
            file_list=paths, labels=self.numbers([label for _, label in rows])
        )

    def cells(self, arrays, shape=None):
        return self._array(
            1,
            shape or (len(arrays), 1),
            b"".join(serialize("") for serialize in arrays),
        )

    def numbers(self, values, shape=None, dtype: str = "f8"):
        data = np.array(values, self.order + dtype).tobytes()
        element_type = {"u1": 2, "i2": 3, "f8": 9, "i8": 12}[dtype]
        return self._array(
            6, shape or (len(values), 1), self._element(element_type, data)
        )

    def text(self, *rows: str):
        column_major = "".join(map("".join, zip(*rows)))
        if self.wide_text:
            data = column_major.encode(
                "utf-16-le" if self.order == "<" else "utf-16-be"
            )
            return self._array(
                4, (len(rows), len(data) // 2 // len(rows)), self._element(4, data)
            )
        return self._array(
            4, (len(rows), len(rows[0])), self._element(16, column_major.encode())
        )

    def _array(self, array_class: int, shape, data: bytes):
        flags = self._element(6, struct.pack(self.order + "II", array_class, 0))
        dimensions = self._element(5, struct.pack(f"{self.order}{len(shape)}i", *shape))
        return lambda name: self._element(
            14, flags + dimensions + self._element(1, name.encode()) + data
        )

    def _element(self, element_type: int, data: bytes) -> bytes:
        if 0 < len(data) <= 4:
            return struct.pack(
                self.order + "I", len(data) << 16 | element_type
            ) + data.ljust(4, b"\0")
        return (
            struct.pack(self.order + "II", element_type, len(data))
            + data
            + bytes(-len(data) % 8)
        )
