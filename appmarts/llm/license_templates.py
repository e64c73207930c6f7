"""License notice templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice with its required key phrases in square brackets.

    A match must contain every key phrase verbatim and at least ``min_coverage`` of the template's
    words, weighted by IDF.
    """

    label: str
    text: str
    min_coverage: float = 0.6


# Short license references that match wherever their words appear consecutively.
MENTIONS = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Conventional names of common licenses and the opening text of their standard notices.
NOTICES = (
    Template("gpl-2", "[the GNU General Public License, version 2]"),
    Template("gpl-3", "[the GNU General Public License, version 3]"),
    Template("lgpl", "[GNU Lesser General Public License]"),
    Template("agpl-3", "[GNU Affero General Public License]"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International License"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " [without restriction], including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
        min_coverage=0.3,
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    *(
        Template(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of [the GNU General Public License] as published by the Free Software"
            f" Foundation, either [version {version}] of the License, or (at your option) any"
            " later version",
        )
        for version in (2, 3)
    ),
)

TEMPLATES = MENTIONS + NOTICES
