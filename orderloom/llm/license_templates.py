"""Default templates for license scanning: license names and standard notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for the license ``label``, with the minimum similarity required to match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


def name_template(label: str, text: str) -> LicenseTemplate:
    """Build a template for a license name, which must match word for word."""
    return LicenseTemplate(text, label, text)


def notice(label: str, text: str) -> LicenseTemplate:
    """Build a template for a standard notice, allowing edits to up to 20% of its words."""
    return LicenseTemplate(f"{label} notice", label, text, min_similarity=0.8)


COMMON_NAMES = (
    name_template("mit", "MIT License"),
    name_template("apache", "Apache License"),
    name_template("gpl", "General Public License"),
)

OTHER_NAMES = (
    name_template("agpl", "Affero General Public License"),
    name_template("lgpl", "Lesser General Public License"),
    name_template("gfdl", "GNU Free Documentation License"),
    name_template("bsd", "BSD License"),
    name_template("isc", "ISC License"),
    name_template("epl", "Eclipse Public License"),
    name_template("mpl", "Mozilla Public License"),
    name_template("cc0", "CC0 1.0"),
    name_template("cc-by", "CC BY 4.0"),
    name_template("cc-by", "Creative Commons Attribution 4.0"),
    name_template("cc-by-nc", "CC BY-NC"),
    name_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    name_template("cc-by-nd", "CC BY-ND"),
    name_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    name_template("cc-by-sa", "CC BY-SA"),
    name_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
)

# The opening sentences of each license's official notice.
NOTICES = (
    notice(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    notice(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    notice(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    notice(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    notice(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    notice(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    notice(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
