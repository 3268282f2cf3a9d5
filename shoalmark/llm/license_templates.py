"""Default templates for the license scan: license names and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. Exact templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


# License names.
NAMES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

# Standard grants and notices that these licenses ask authors to include in a work.
NOTICES = (
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    Template("all-rights-reserved", "All rights reserved."),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template(
        "cc0",
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
        "related or neighboring rights to this work.",
    ),
    Template(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    Template(
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = NAMES + NOTICES
