"""Standard notices and short statements for common licenses, keyed by SPDX identifier."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# License names substituted into the STATEMENTS templates.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
}
STATEMENTS = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

# Opening text of the standard per-file license headers.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
NOTICES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": (
        f"{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_NOTICE.format("General", 2),
    "GPL-3.0": _GNU_NOTICE.format("General", 3),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", 3),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# Grants no rights. It often appears above an actual license, which then takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license, text`` rows, with several texts per license."""
    rows = [
        *NOTICES.items(),
        *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES | NOTICES),
        *(
            (spdx, statement.format(name))
            for spdx, names in NAMES.items()
            for name in names
            for statement in STATEMENTS
        ),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    # Embed the rows as a literal so that executors do not need a Python worker.
    rows_json = lit(
        json.dumps([{"license": spdx, "text": text} for spdx, text in rows])
    )
    templates = from_json(rows_json, "array<struct<license: string, text: string>>")
    return spark.range(1, numPartitions=1).select(inline(templates))
