"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, count
from xml.etree import ElementTree

from boxledger.schema import CORNER_COLUMNS, TABLES

LAST_WINS_ROOTS = ["annotation", "annotations", "Annotation", "Annotations"]
FIRST_WINS_ROOTS = ["Annotation", "annotation", "Annotations", "annotations"]
XML_WHITESPACE = " \t\r\n"


def parse_class_from_path(path: str) -> tuple[str, str]:
    synset, hyphen, name = path.split("/")[0].partition("-")
    return synset, (name if hyphen else synset).replace("_", " ")


def candidate_annotation_paths(path: str) -> list[str]:
    base_name, _, extension = path.split("/")[-1].rpartition(".")
    stem = path[: -len(extension) - 1] if base_name and extension else path
    return [name + suffix for name in (stem, path) for suffix in ("", ".xml")]


def number(text: str) -> int | None:
    text = text.strip(XML_WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return int(Decimal(text)) if -(2**63) - 1 < Decimal(text) < 2**63 else None


def area(box) -> int:
    return (box[2] - box[0]) * (box[3] - box[1])


def is_valid(box) -> bool:
    return box[0] < box[2] and box[1] < box[3]


def has_iou_at_least_half(box_a, box_b) -> bool:
    intersection = (*map(max, box_a[:2], box_b[:2]), *map(min, box_a[2:], box_b[2:]))
    return is_valid(intersection) and 3 * area(intersection) >= area(box_a) + area(
        box_b
    )


def brute_force_overlap_groups(boxes) -> list[tuple]:
    """Group (bbox_id, image_id, corners...) rows into connected components of overlapping boxes by pairwise comparison."""
    boxes_by_image = defaultdict(dict)
    for row in boxes:
        if is_valid(row[2:6]):
            boxes_by_image[row[1]][row[0]] = row[2:6]
    result = []
    for image_id, corners in boxes_by_image.items():
        group_by_box_id = {box_id: frozenset([box_id]) for box_id in corners}
        for id_a, id_b in combinations(corners, 2):
            if id_b not in group_by_box_id[id_a] and has_iou_at_least_half(
                corners[id_a], corners[id_b]
            ):
                merged = group_by_box_id[id_a] | group_by_box_id[id_b]
                group_by_box_id.update(dict.fromkeys(merged, merged))
        for group in set(group_by_box_id.values()):
            xmins, ymins, xmaxs, ymaxs = zip(*(corners[box_id] for box_id in group))
            result.append(
                (
                    min(group),
                    image_id,
                    len(group),
                    min(xmins),
                    min(ymins),
                    max(xmaxs),
                    max(ymaxs),
                )
            )
    return result


class ReferenceDocument:
    """An annotation file parsed with the standard library's ElementTree."""

    def __init__(self, xml: str):
        try:
            root, self.is_well_formed = ElementTree.fromstring(xml), True
        except ElementTree.ParseError:
            root, self.is_well_formed = ElementTree.Element("nothing"), False

        def find_texts(parent, child_tag: str, tags) -> list | None:
            return next(
                (
                    [child.findtext(tag) for tag in tags]
                    for child in parent.iterfind(child_tag)
                ),
                None,
            )

        objects = dict(enumerate(root.iterfind("object"), start=1))
        self.names = [obj.findtext("name", "") for obj in objects.values()]
        self.box_texts = {
            i: texts
            for i, obj in objects.items()
            if (texts := find_texts(obj, "bndbox", CORNER_COLUMNS))
        }
        corners = {
            i: [0 if text is None else number(text) for text in texts]
            for i, texts in self.box_texts.items()
        }
        self.is_broken = not self.is_well_formed or any(
            None in box for box in corners.values()
        )
        self.boxes = (
            {}
            if self.is_broken
            else {i: tuple(box) for i, box in corners.items() if is_valid(box)}
        )

        size_texts = find_texts(root, "size", ("width", "height"))
        self.written_size = (
            tuple(map(number, size_texts)) if size_texts and all(size_texts) else None
        )
        self.size_status = (
            "absent"
            if self.written_size is None
            else "bad" if None in self.written_size else "ok"
        )
        self.size = (
            self.written_size
            if self.size_status == "ok" and not self.is_broken
            else None
        )

    @property
    def problem(self) -> str | None:
        if self.is_broken:
            return "bad_coordinate" if self.is_well_formed else "malformed_xml"
        return "bad_size" if self.size_status == "bad" else None


@dataclass
class ImageState:
    image_id: int
    file_name: str
    synset: str
    size: tuple = (None, None)
    assignment: tuple = (None, None)
    boxes: list = field(default_factory=list)
    read_boxes: Counter = field(default_factory=Counter)


class CatalogState:
    """An in-memory reference catalog that applies loads one entry at a time."""

    def __init__(self, breeds=(), images=(), splits=(), boxes=()):
        self.classes = {
            synset: (breed_id, name, label) for breed_id, label, synset, name in breeds
        }
        synsets = {values[0]: synset for synset, values in self.classes.items()}
        self.images = {
            row[2]: ImageState(row[0], row[3], synsets[row[1]], tuple(row[4:]))
            for row in images
        }
        images_by_id = {image.image_id: image for image in self.images.values()}
        for image_id, *assignment in splits:
            images_by_id[image_id].assignment = tuple(assignment)
        for row in boxes:
            images_by_id[row[1]].boxes.append(row[2:6])
            images_by_id[row[1]].read_boxes[row[2:6]] += row[6] == "annotation"
        self._last_image_id = max(images_by_id, default=0)
        self.met_a_clash = self.met_a_fault = False

    def apply_entries(self, entries, overwrite: bool) -> None:
        for split, path, label in entries:
            synset, name = parse_class_from_path(path)
            existing = self.classes.get(synset)
            has_conflict = not (existing and existing[2] == label) and label in (
                used for _, _, used in self.classes.values()
            )
            self.met_a_clash |= has_conflict
            if overwrite or not (existing or has_conflict or split == "test"):
                breed_id = (
                    existing[0]
                    if existing
                    else max((values[0] for values in self.classes.values()), default=0)
                    + 1
                )
                self.classes[synset] = (breed_id, name, label)
            if synset in self.classes:
                self._list_image(path, synset, (split, label), overwrite)

    def apply_files(
        self, documents: dict[str, ReferenceDocument], strict_sizes: bool
    ) -> int:
        initial_box_count = self.box_count
        for path, image in self.images.items():
            if (name := find_best_annotation_file(path, documents)) is not None:
                if (
                    documents[name].is_broken
                    or strict_sizes
                    and documents[name].problem
                ):
                    self.met_a_fault = True
                else:
                    image.boxes += documents[name].boxes.values()
                    image.size = documents[name].size or image.size
        return self.box_count - initial_box_count

    def reread(
        self, paths, documents: dict[str, ReferenceDocument], strict_sizes: bool = True
    ) -> None:
        for path in paths:
            if (
                doc := documents.get(find_best_annotation_file(path, documents))
            ) and not (doc.is_broken or strict_sizes and doc.problem):
                image = self.images[path]
                retained_boxes = Counter(image.boxes) - image.read_boxes
                image.size, image.read_boxes = doc.size or image.size, Counter(
                    doc.boxes.values()
                )
                image.boxes = list((retained_boxes + image.read_boxes).elements())

    @property
    def box_count(self) -> int:
        return sum(len(image.boxes) for image in self.images.values())

    def overview(self) -> list[tuple]:
        rows = []
        for path, image in self.images.items():
            breed_id, name, label = self.classes[image.synset]
            identifiers = (
                path,
                image.image_id,
                image.file_name,
                breed_id,
                image.synset,
                name,
                label,
            )
            rows.append(
                (
                    *identifiers,
                    *image.assignment,
                    *image.size,
                    len(image.boxes),
                    sum(map(area, image.boxes)),
                )
            )
        return rows

    def values(self) -> dict[tuple, object]:
        """Return every value tracked by the change log, keyed by (kind, item, field)."""
        snapshot = {}
        for synset, (_, name, label) in self.classes.items():
            snapshot |= {
                ("breed", synset, "breed_name"): name,
                ("breed", synset, "class_label"): label,
            }
        for path, image in self.images.items():
            field_names = (
                "synset",
                "file_name",
                "split",
                "list_label",
                "width",
                "height",
            )
            fields = dict(
                zip(
                    field_names,
                    (image.synset, image.file_name, *image.assignment, *image.size),
                )
            )
            fields |= {
                ",".join(map(str, box)): copies
                for box, copies in image.read_boxes.items()
            }
            snapshot |= {("image", path, name): value for name, value in fields.items()}
        return snapshot

    def summary(self) -> list[tuple]:
        rows = []
        for synset, (breed_id, name, label) in self.classes.items():
            images = [image for image in self.images.values() if image.synset == synset]
            split_counts = Counter(
                image.assignment[0] for image in images for _ in image.boxes or [None]
            )
            areas = [area(box) for image in images for box in image.boxes]
            mean_area = areas and float(
                (Decimal(sum(areas)) / len(areas)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )
            counts = (
                len(images),
                split_counts["train"],
                split_counts["test"],
                len(areas),
            )
            rows.append(
                (breed_id, label, synset, name, *counts, mean_area if areas else None)
            )
        return rows

    def _list_image(
        self, path: str, synset: str, assignment: tuple, overwrite: bool
    ) -> None:
        file_name = path.split("/")[-1]
        if path not in self.images:
            self._last_image_id += 1
            self.images[path] = ImageState(self._last_image_id, file_name, synset)
        image = self.images[path]
        if overwrite:
            image.file_name, image.synset = file_name, synset
        if overwrite or image.assignment[0] is None:
            image.assignment = assignment


def find_best_annotation_file(path: str, documents: dict) -> str | None:
    return next(
        (name for name in candidate_annotation_paths(path) if name in documents), None
    )


def filter_valid_rows_cascading(tables, is_valid_row) -> list[list]:
    """Return the rows of the four tables that pass validation and whose parent row was also retained.

    `is_valid_row` receives the table, the row and the value counts of the table's unique columns.
    """
    valid_rows = {}
    for table, rows in zip(TABLES, tables):
        value_counts = Counter(
            (name, getattr(row, name)) for row in rows for name in table.unique
        )
        valid_rows[table] = [
            row for row in rows if is_valid_row(table, row, value_counts)
        ]
        if table.parent:
            parent_keys = {row[0] for row in valid_rows[table.parent]}
            valid_rows[table] = [
                row
                for row in valid_rows[table]
                if getattr(row, table.parent.key) in parent_keys
            ]
    return list(valid_rows.values())


def sort_list_entries(list_rows) -> list[tuple]:
    """Filter, deduplicate and sort (shard_id, split, pos, raw_path, label, ...) rows into (split, path, label) entries."""
    valid_rows = {
        tuple(row[:5])
        for row in list_rows
        if row[1] in ("train", "test") and row[3] and row[4] is not None
    }
    sorted_rows = sorted(valid_rows, key=lambda row: (row[1] == "test", row[0], row[2]))
    return [
        (split, path.replace("\\", "/"), label)
        for _, split, _, path, label in sorted_rows
    ]
