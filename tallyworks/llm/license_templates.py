"""Templates for common license statements, as (license, text) pairs. A license may have several templates.

Double square brackets mark required phrases, which distinguish a license from similar ones and must appear in a match.
"""

# GNU licenses as (SPDX identifier, title, version), with the title and version as written in their notices.
_GNU_LICENSES = (
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_NOTICE = (
    "This work is licensed under the [[GNU {} Public License]], [[version {}]]."
)

# One-line license notices, labeled by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the [[Apache License]], [[Version 2.0]]."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    *(
        (name, _GNU_NOTICE.format(title, version))
        for name, title, version in _GNU_LICENSES
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [[Mozilla Public License]], [[v. 2.0]].",
    ),
    ("CC-BY-4.0", "Licensed under [[CC BY 4.0]]."),
    (
        "CC-BY-4.0",
        "licensed under a Creative Commons [[Attribution 4.0]] International License",
    ),
    ("CC-BY-SA-4.0", "Licensed under [[CC BY-SA 4.0]]."),
    (
        "CC-BY-SA-4.0",
        "licensed under a Creative Commons [[Attribution-ShareAlike 4.0]] International License",
    ),
    ("CC-BY-NC-4.0", "Licensed under [[CC BY-NC 4.0]]."),
    (
        "CC-BY-NC-4.0",
        "licensed under a Creative Commons [[Attribution-NonCommercial 4.0]] International License",
    ),
    ("CC0-1.0", "[[CC0 1.0]] Universal Public Domain Dedication"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
)

# Grant clauses from the standard license texts and file headers.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the [[GNU {} Public
    License]] as published by the Free Software Foundation, either [[version {}]] of the License, or (at your
    option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

GRANTS = (
    *(
        (name, _GNU_HEADER.format(title, version))
        for name, title, version in _GNU_LICENSES
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
)

# SPDX tags for the licenses above and these additional identifiers. Only the first license in an expression is matched.
_SPDX_ONLY_LICENSES = "0BSD Apache-1.1 Artistic-2.0 BSD-4-Clause BSL-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 MIT-0 MPL-1.1 Zlib"
_SPDX_LICENSES = {name for name, _ in NOTICES + GRANTS}.union(
    _SPDX_ONLY_LICENSES.split()
) - {"all-rights-reserved"}
TAGS = tuple(
    (name, f"SPDX-License-[[Identifier: {name}]]") for name in sorted(_SPDX_LICENSES)
)

TEMPLATES = NOTICES + GRANTS + TAGS
