"""Text templates for licence detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

# In lowercased text, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only non-ASCII character that lowercases to an ASCII letter, and a replacement that does not.
LOOKALIKE = "\N{KELVIN SIGN}", "\N{LATIN SMALL LETTER KRA}"


def extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.replace(*LOOKALIKE).lower())


@dataclass(frozen=True)
class Template:
    """A licence phrase and the label assigned to texts that match it.

    A match is a consecutive run of the template's words with at most ``max_changes`` substitutions,
    none of them within ``key_phrases``. *Base* templates are also reported separately.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    max_changes: int = 0
    is_base: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.max_changes < len(self.words):
            raise ValueError(
                f"template {self.label} must keep at least one word unchanged"
            )

    @property
    def words(self) -> list[str]:
        return extract_words(self.text)

    @property
    def key_offsets(self) -> list[int]:
        """The positions of the words that belong to a key phrase."""
        words, offsets = self.words, set()
        for phrase in map(extract_words, self.key_phrases):
            starts = [
                i for i in range(len(words)) if words[i : i + len(phrase)] == phrase
            ]
            if not starts:
                raise ValueError(
                    f"template {self.label} lacks its key phrase {' '.join(phrase)}"
                )
            offsets.update(range(starts[0], starts[0] + len(phrase)))
        return sorted(offsets)


# Three base phrases, the names of common licences, and the opening words of some licence texts.
TEMPLATES = (
    Template("cc-by", "CC BY", is_base=True),
    Template("gpl", "General Public License", is_base=True),
    Template("reserved", "All rights reserved", is_base=True),
    Template("agpl", "Affero General Public License"),
    Template(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache", "2.0"), 1
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("GNU General Public", "2"),
        1,
    ),
    Template(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("GNU General Public", "3"),
        1,
    ),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "under the MIT License", ("the MIT",), 1),
    Template(
        "mpl-2.0", "the Mozilla Public License, v. 2.0", ("Mozilla Public", "2.0"), 2
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
        3,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
        3,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
        3,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
        2,
    ),
)
