"""Wordings of licence notices, by SPDX identifier.  The words between « and » tell a licence from others.

Full texts are in the folder ``license_texts``, one file a licence.
"""

from importlib import resources

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

APACHE_HEADER = """Licensed under the «Apache License, Version 2.0» (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the «GNU
{name}» as published by the Free Software Foundation, either «version {version}» of the License, or (at your
option) any later version."""
GPL_HEADER = GNU_HEADER.format(work="program", name="General Public License", version="3")

MPL_HEADER = """This Source Code Form is subject to the terms of the «Mozilla Public License, v. 2.0»."""

NOTICES = {
    "MIT": ["Released under the «MIT License».", "Licensed under the «MIT License».", MIT_GRANT],
    "ISC": [ISC_GRANT],
    "BSD-2-Clause": ["Licensed under the «BSD 2-Clause» License.", BSD_GRANT],
    "BSD-3-Clause": ["Licensed under the «BSD 3-Clause» License."],
    "Apache-2.0": ["Licensed under the «Apache License, Version 2.0».", APACHE_HEADER],
    "MPL-2.0": [MPL_HEADER],
}

#: The GNU licences: identifier, name, version, and what their headers call the licensed work.
GNU = [
    ("GPL-2.0", "General Public License", "2", "program"),
    ("GPL-3.0", "General Public License", "3", "program"),
    ("LGPL-2.0", "Library General Public License", "2", "library"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    ("LGPL-3.0", "Lesser General Public License", "3", "library"),
    ("AGPL-3.0", "Affero General Public License", "3", "program"),
]

#: The Creative Commons licences: short and long names of their terms, and the versions in use with the long name's ending.
CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def all_templates() -> dict[str, list[str]]:
    """Notices, headers and full texts of every licence."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for spdx, name, version, work in GNU:
        notice = f"This work is licensed under the «GNU {name}, version {version}»."
        found[spdx] = [notice, GNU_HEADER.format(work=work, name=name, version=version)]
    for short, long in CC_TERMS.items():
        for version, ending in CC_VERSIONS.items():
            notice = f"This work is licensed under a «Creative Commons {long} {version}» {ending} License."
            found[f"CC-{short}-{version}"] = [f"Licensed under «CC {short} {version}».", notice]
    for file in sorted(resources.files("ovenline.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


TEMPLATES = all_templates()
