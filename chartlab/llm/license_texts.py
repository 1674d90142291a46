"""Phrases and notice templates used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """One sentence of a license notice. Licenses in a `family` differ by only a few words."""

    label: str
    family: str
    text: str


# Maps lowercase license names to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICES = [
    "Licensed under the GNU {} Public License",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation",
]
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Excerpts from the published texts of other licenses, and common ways of referring to them.
_OTHER_NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ],
    "bsd": [
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "cc0": ["CC0 1.0 Universal"],
    "all-rights-reserved": ["All rights reserved"],
}

TEMPLATES = (
    *(
        Template(label, "gnu", notice.format(name))
        for label, name in _GNU_NAMES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(label, "creative-commons", f"Licensed under {alias}")
        for label, name in _CREATIVE_COMMONS_NAMES.items()
        for alias in (label, f"Creative Commons {name}")
    ),
    *(
        Template(label, label, text)
        for label, texts in _OTHER_NOTICES.items()
        for text in texts
    ),
)
