"""Column expressions for parsing image paths of the form `<synset>-<breed_name>/.../<file_name>`.

Paths are not trimmed or case-folded; paths that differ in any code point identify different images.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a file extension: the last dot and what follows it, unless the dot starts or ends the file name.
_SUFFIX_PATTERN = r"(?<=[^/])\.[^./]++\z"

ANNOTATION_SUFFIX = ".xml"


def normalize_separators(raw_path: Column | str) -> Column:
    return F.replace(raw_path, F.lit("\\"), F.lit("/"))


def first_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", 1)


def extract_synset(path: Column | str) -> Column:
    """Extract the class's natural key: the first path segment up to its first hyphen, if any."""
    return F.substring_index(first_segment(path), "-", 1)


def breed_name_from_folder(folder: Column | str) -> Column:
    """Return the folder name after its first hyphen (or all of it if none), replacing underscores with spaces."""
    return underscores_to_spaces(F.substr(folder, F.instr(folder, "-") + 1))


def breed_name_from_path(path: Column | str) -> Column:
    return breed_name_from_folder(first_segment(path))


def extract_file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def strip_suffix(path: Column | str) -> Column:
    """Remove the file extension from a path, ignoring dots in directory names."""
    return F.regexp_replace(path, _SUFFIX_PATTERN, "")


def strip_all_suffixes(path: Column | str) -> Column:
    """Truncate a path at its file name's first dot, giving a key shared by an image and its annotation candidates."""
    return F.regexp_replace(path, r"\.[^/]*+\z", "")


def annotation_candidates(path: Column | str) -> Column:
    """Return the four candidate paths for an image's annotation file, in priority order."""
    stem = strip_suffix(path)
    suffix = F.lit(ANNOTATION_SUFFIX)
    return F.array(stem, F.concat(stem, suffix), path, F.concat(path, suffix))


def strip_annotation_suffixes(path: Column | str) -> Column:
    """Remove every trailing `.xml`, so a path maps to the same key with or without that suffix."""
    return F.regexp_replace(path, rf"(?:{re.escape(ANNOTATION_SUFFIX)})++\z", "")


def candidate_image_stems(annotation_path: str) -> Column:
    """Return the possible stems of images that have this file as an annotation candidate."""
    without_xml = F.regexp_replace(
        annotation_path, rf"{re.escape(ANNOTATION_SUFFIX)}\z", ""
    )
    return F.array_distinct(
        F.array(
            annotation_path,
            strip_suffix(annotation_path),
            without_xml,
            strip_suffix(without_xml),
        )
    )


def lowercase_ascii(path: Column | str) -> Column:
    """Lowercase only the letters A to Z, which all case-insensitive systems fold the same way."""
    is_ascii = F.octet_length(path) == F.char_length(path)
    return F.when(is_ascii, F.lower(path)).otherwise(
        F.translate(path, string.ascii_uppercase, string.ascii_lowercase)
    )


def underscores_to_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit("_"), F.lit(" "))
