"""Notice templates for detecting common licenses, keyed by SPDX identifier."""

# Short license names as they appear in prose.
_NAME_TEMPLATES = (
    ("MIT", "the MIT License"),
    ("MIT", "under MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Lesser General Public License, version 3"),
    ("AGPL-3.0", "Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as"
    " published by the Free Software Foundation, either version {} of the License, or (at your"
    " option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

# Opening grant clauses of the licenses or their recommended file headers.
_GRANT_TEMPLATES = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    ("GPL-2.0", _GNU_GRANT.format("General Public License", "2")),
    ("GPL-3.0", _GNU_GRANT.format("General Public License", "3")),
    ("LGPL-2.1", _GNU_GRANT.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_GRANT.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU_GRANT.format("Affero General Public License", "3")),
    (
        "MPL-2.0",
        "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    (
        "BSD-3-Clause",
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_SPDX_TEMPLATES = tuple(
    (name, f"SPDX-License-Identifier: {name}")
    for name in dict(_NAME_TEMPLATES + _GRANT_TEMPLATES)
)

TEMPLATES = _NAME_TEMPLATES + _GRANT_TEMPLATES + _SPDX_TEMPLATES
