"""Generate a small synthetic dataset in which nearly every row is an edge case or deliberately corrupted."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support.inputs import MatWriter, make_annotation_xml
from tests.support.models import candidate_annotation_paths

FOLDERS = [
    *(
        "n01-toy_terrier",
        "n01-Toy_Terrier",
        "n02-black-and-tan_hound",
        "plain_dir",
        "n03-",
        "-no_synset",
        "*-star",
    ),
    *(
        "n04-löwchen",
        "n05-\N{DOG}",
        "n05 -padded ",
        "N05-upper",
        "n06-toy_terrier",
        "n" * 70 + "-long",
    ),
    *(f"n1{index}-late_{index}" for index in range(8)),
]
FILE_NAMES = [
    *(
        "a.jpg",
        "A.jpg",
        "a.png",
        "a",
        "a.xml",
        "a.jpg.xml",
        "a.jpg ",
        "b.c.jpg",
        ".hidden",
        "dot.",
        "sub.dir/c",
    ),
    *(
        "50% off.jpg",
        "é.jpg",
        "e\N{COMBINING ACUTE ACCENT}.jpg",
        "line.jpg\n",
        "\N{DOG}" * 200 + ".jpg",
        "x" * 520,
    ),
]
EDGE_CASE_TEXTS = ["", "Train", "val", "p" * 64 + " ", "\N{DOG}" * 64, "w" * 600]
EDGE_CASE_NUMBERS = [
    "5.9",
    "-3.7",
    " 12 ",
    "+7",
    "1.5e1",
    ".5",
    "4.",
    None,
    None,
    "",
    " ",
    "NaN",
    "1d",
    "1e30",
    "1,5",
]
EDGE_CASE_DOCUMENTS = [
    *(
        "",
        "plain text",
        "<annotation/>",
        "<annotation><size>",
        "<a></b>",
        "<a>x & y</a>",
    ),
    make_annotation_xml((9, 9), (0, 0, 5, 5)) * 2,
    make_annotation_xml((9, 9), (0, 0, 5, 5)) + "\n<!-- done -->\n",
    "<r><!-- <object/> --><group><object><bndbox><xmax>3</xmax><ymax>3</ymax></bndbox></object></group></r>",
    '<r><object a="b"><bndbox><ymax>4</ymax><xmax u="px"><![CDATA[6]]></xmax></bndbox><bndbox/></object></r>',
]
MANIFESTS = [
    '{"train_rows": 14, "test_rows": 14, "total_rows": 28}',
    '{\n"old": {"train_rows": 1},\n"train_rows": 13, "test_rows": "14", "total_rows": 28.0}',
    '{"train_rows": 14, "test_rows": 1',
    '{"train_rows": 14} and more',
    '[{"train_rows": 14}]',
    '{"train_rows": -1, "test_rows": null, "total_rows": true}',
    "",
]

# Chosen so that timestamps span the start of daylight saving time in the test time zone.
START_TIME = datetime(2024, 3, 9, 2, 30)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    paths = [
        f"{folder}/{name}" for folder in FOLDERS for name in rng.sample(FILE_NAMES, 9)
    ] + ["loose.jpg", "/rooted"]
    stored_tables = _generate_stored_tables(rng, paths)
    return {
        **stored_tables,
        **_generate_staged_tables(rng, stored_tables),
        "list_entries": _generate_list_entries(rng, paths),
        "list_files": _generate_list_files(rng, paths),
        "annotation_files": _generate_annotation_files(rng, paths),
        "load_manifests": [
            (shard, MANIFESTS[shard % len(MANIFESTS)]) for shard in range(-1, 12)
        ]
        + [(99, "{}")],
    }


def _class_label(path: str) -> int:
    synsets = sorted({folder.partition("-")[0] for folder in FOLDERS} | {"loose.jpg"})
    return synsets.index(path.split("/")[0].partition("-")[0])


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        hours=12 * rng.randrange(6), microseconds=rng.choice([0, 0, 1])
    )


def _random_box(rng: random.Random) -> tuple[int, ...]:
    x = rng.randrange(-2, 6)
    y = rng.randrange(-2, 6)
    scale = rng.choice([1] * 9 + [30_000])
    return (
        x,
        y,
        (x + rng.randrange(-1, 12)) * scale,
        (y + rng.randrange(-1, 12)) * scale,
    )


def _generate_stored_tables(
    rng: random.Random, paths: list[str]
) -> dict[str, list[tuple]]:
    synsets = ["n01", "n02", "plain_dir", "*", "n04", "n05", "n06", "n" * 70]
    names = rng.choices(["same", "Same", "\N{DOG}"], k=len(synsets))
    breeds = [
        (3 * i, None if i == 4 else _class_label(synset), synset, names[i])
        for i, synset in enumerate(synsets)
    ]
    dimensions = [None, 0, 7, 8, 10, 12, 13, 15, 200_000]
    images = []
    for i, path in enumerate(rng.sample(paths, 120)):
        file_name = rng.choice([path.split("/")[-1]] * 5 + ["other"])
        images.append(
            (
                2 * i - 9,
                rng.choice(breeds)[0],
                path,
                file_name,
                *rng.choices(dimensions, k=2),
            )
        )
    splits = [
        (image[0], rng.choice(["train", "test"]), rng.choice([None, 1, 3, 4, 77]))
        for image in images[10:]
    ]
    box_image_ids = [images[20][0]] * 150 + [
        image[0] for image in rng.choices(images[:100], k=250)
    ]
    sources = ["annotation"] * 4 + ["manual", "Annotation", "s" * 65]
    boxes = [
        (image_id, *_random_box(rng), rng.choice(sources)) for image_id in box_image_ids
    ]
    return {
        "breeds": [
            *breeds,
            (40, None, "unlisted", "same"),
            (41, 500, "empty", "a \"b\", 'c'"),
        ],
        "images": images,
        "dataset_split": splits,
        "bounding_boxes": [
            (5 * i, *box) for i, box in enumerate(boxes + rng.sample(boxes, 60))
        ],
    }


def _generate_staged_tables(
    rng: random.Random, stored_tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    def corrupt_rows(rows: list[tuple]) -> list[tuple]:
        corrupted = []
        for row in rng.sample(rows, len(rows) // 4):
            column = rng.randrange(len(row))
            edge_cases = EDGE_CASE_TEXTS if isinstance(row[column], str) else [-77]
            corrupted.append(
                (
                    *row[:column],
                    rng.choice([None, rng.choice(rows)[column], *edge_cases]),
                    *row[column + 1 :],
                )
            )
        null_row = (None,) * len(rows[0])
        return [
            *rows[1:],
            *corrupted,
            *rng.choices(rows[1:] + corrupted, k=len(rows) // 5),
            null_row,
            null_row,
        ]

    table_names = ("staged_breeds", "staged_images", "staged_splits", "staged_boxes")
    return {
        name: corrupt_rows(rows)
        for name, rows in zip(table_names, stored_tables.values())
    }


def _generate_list_entries(rng: random.Random, paths: list[str]) -> list[tuple]:
    rows = []
    for shard in [-(2**40), *range(14)]:
        for split in (
            ("val",) if shard == 13 else ("train",) if shard == 3 else ("train", "test")
        ):
            for pos in range(14) if shard < 6 else (0, 70, 2**35):
                path = rng.choice(paths)
                label = (
                    rng.randrange(4, 18)
                    if shard < 3 and rng.random() < 0.6
                    else _class_label(path)
                )
                if shard == 4 and pos < 3:
                    path, label = [(None, label), ("", label), (path, None)][pos]
                rows.append(
                    (
                        shard,
                        split,
                        pos,
                        path and path.replace("/", rng.choice("//\\")),
                        label,
                        _random_timestamp(rng),
                    )
                )
    # The last shard restores each class's correct label, so an upsert finishes with no label conflicts.
    rows += [
        (2**40, "test", pos, f"{folder}/a.jpg", _class_label(folder), START_TIME)
        for pos, folder in enumerate(FOLDERS)
    ]
    rows.append(
        (
            2**40,
            "test",
            len(FOLDERS),
            "loose.jpg",
            _class_label("loose.jpg"),
            START_TIME,
        )
    )
    return rng.sample(rows + rng.choices(rows, k=40), len(rows) + 40)


def _generate_list_files(rng: random.Random, paths: list[str]) -> list[tuple]:
    valid_paths = [path + "-listed.jpg" for path in paths[:-2]]
    files = []
    for volume in (7, -1, 30):
        for name in ("train_list.mat", "test_list.mat", "file_list.mat"):
            writer = MatWriter(
                compress=rng.random() < 0.5, wide_text=rng.random() < 0.5
            )
            rows = [
                (path.replace("/", rng.choice("/\\")), _class_label(path) + 0.5)
                for path in rng.choices(valid_paths, k=12)
            ]
            files.append((volume, name, writer.split_list(rows)))
    truncated_mat = files[0][2][:200]
    empty_mat = MatWriter().file()
    return [
        *files,
        (7, "notes.txt", b"notes"),
        (7, "test_list.mat.tmp", truncated_mat),
        (8, "x.mat", empty_mat),
    ]


def _generate_annotation_files(rng: random.Random, paths: list[str]) -> list[tuple]:
    def generate_xml(corruption_rate: float) -> str:
        def corrupt(numbers):
            return [
                (
                    rng.choice(EDGE_CASE_NUMBERS)
                    if rng.random() < corruption_rate
                    else number
                )
                for number in numbers
            ]

        if rng.random() < 2 * corruption_rate:
            return rng.choice(EDGE_CASE_DOCUMENTS)
        boxes = [
            rng.choice([None, *[corrupt(_random_box(rng))] * 5])
            for _ in range(rng.randrange(4))
        ]
        size = rng.choice([None, *[corrupt(corrupt(rng.choices([0, 7, 8], k=2)))] * 4])
        name = rng.choice(["toy_terrier", " toy terrier\n", "a &amp; b", "", None])
        return make_annotation_xml(size, *boxes, *boxes[:1], name=name)

    files = {"annotation": "<a/>", "annotation/orphan/x": generate_xml(0)}
    for path in paths:
        for name in rng.sample(candidate_annotation_paths(path), rng.randrange(3)):
            files[
                f"{rng.choice(['annotation'] * 5 + ['Annotation', 'Annotation', 'old'])}/{name}"
            ] = generate_xml(0.06)
        for root in ("annotation", "Annotation"):
            files[
                f"{root}/{rng.choice(candidate_annotation_paths(path + '-listed.jpg'))}"
            ] = generate_xml(0)
    class_folders = {path: path.split("/")[1] for path in files if path.count("/") > 1}
    return [
        (path, class_folders.get(path), xml, _random_timestamp(rng))
        for path, xml in files.items()
    ]
