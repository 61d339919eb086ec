"""Text templates for detecting common licenses, covering both short mentions and standard notices.

Keys are SPDX identifiers, unversioned if the template names no version. Matching ignores case and punctuation.
"""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License"""

_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": ("BSD 2-Clause", _BSD_TWO_CLAUSES),
    "BSD-3-Clause": ("BSD 3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    "ISC": (
        "the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear""",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "All-Rights-Reserved": ("All rights reserved",),
    **{family: (name,) for family, (name, _) in _GNU_LICENSES.items()},
    **{
        f"{family}-{float(version)}": (
            f"{name}, version {version}",
            f"{name} v{version}",
            f"SPDX-License-Identifier: {family}-{float(version)}",
            _GNU_NOTICE.format(name=name, version=version),
        )
        for family, (name, versions) in _GNU_LICENSES.items()
        for version in versions
    },
    **{
        f"CC-{terms}-{version}": (
            f"CC {terms} {version}",
            f"Creative Commons {name} {version}",
        )
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}
