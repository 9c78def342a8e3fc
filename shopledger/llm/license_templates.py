"""Notice templates for detecting widely used licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice with the phrases that a match must and must not contain.

    The first key phrase must have at least two words and appear in ``text``.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    excluded_phrases: tuple[str, ...] = ()


# License names mapped to their labels. Any occurrence in a text counts as a mention.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _build_gnu_templates(label: str, name: str, version: str) -> list[Template]:
    """Build templates for a GNU license's one-line notice and recommended source file header."""
    short_notice = f"This work is licensed under the {name}, version {version}."
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )
    return [
        Template(label, short_notice, (f"{name} version {version}",)),
        Template(
            label, header, (name, "Free Software Foundation", f"version {version}")
        ),
    ]


def _build_creative_commons_templates(*terms: str) -> list[Template]:
    """Build abbreviated and full-name templates for a CC BY license with additional ``terms``."""
    term_names = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
    label = "-".join(["cc", "by", *terms])
    title = "-".join(
        ["Creative Commons Attribution", *(term_names[term] for term in terms)]
    )
    return [
        Template(
            label,
            f"Licensed under {name}",
            (name,),
            tuple(f"{name} {x}" for x in suffixes),
        )
        for name, suffixes in ((label, term_names), (title, term_names.values()))
    ]


_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_PHRASES = (
    "Redistributions in binary form must reproduce",
    "source code must retain",
)

# Each text is the standard notice recommended by the license or its steward.
TEMPLATES = (
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates(),
    *_build_creative_commons_templates("sa"),
    *_build_creative_commons_templates("nd"),
    *_build_creative_commons_templates("nc"),
    *_build_creative_commons_templates("nc", "sa"),
    *_build_creative_commons_templates("nc", "nd"),
    Template("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License, Version 2.0",),
    ),
    Template("mit", "Released under the MIT License.", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template("bsd-2-clause", _BSD_NOTICE, _BSD_PHRASES, ("Neither the name",)),
    Template(
        "bsd-3-clause",
        f"{_BSD_NOTICE} 3. Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software",
        (*_BSD_PHRASES, "endorse or promote"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee is hereby granted", "Permission to use"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Template(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0.",
        ("Boost Software License",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered software", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved.", ("All rights reserved",)),
)
