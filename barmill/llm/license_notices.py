"""Notice templates for common licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice text for a license. ``terms`` is the license category, such as copyleft."""

    license: str
    terms: str
    text: str


# Sentences from the licenses' own texts and recommended headers, and the usual one-line notices.
_LICENSE_TEXTS = {
    ("MIT", "permissive"): (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    ("Apache-2.0", "permissive"): (
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", "permissive"): (
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    ("BSD-3-Clause", "permissive"): (
        """nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission""",
    ),
    ("ISC", "permissive"): (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    ("Unlicense", "public domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "public domain"): ("CC0 1.0 Universal Public Domain Dedication",),
    ("MPL-2.0", "copyleft"): (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("LicenseRef-All-Rights-Reserved", "reserved"): ("All rights reserved",),
}

# Names and versions of the GNU licenses, and names and categories of the Creative Commons licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)


def common_templates() -> list[Template]:
    """Return the built-in notice templates, plus an SPDX tag template for each license."""
    license_texts = dict(_LICENSE_TEXTS)
    for spdx_id, name, version in _GNU_LICENSES:
        license_texts[spdx_id, "copyleft"] = (
            f"licensed under the GNU {name} Public License, version {version}",
            f"""free software: you can redistribute it and/or modify it under the terms of the GNU
            {name} Public License as published by the Free Software Foundation, either version
            {version} of the License""",
        )
    for code, name, terms in _CREATIVE_COMMONS_LICENSES:
        license_texts[f"CC-{code}-4.0", terms] = (
            f"Licensed under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International",
        )
    return [
        Template(spdx_id, terms, text)
        for (spdx_id, terms), texts in license_texts.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
