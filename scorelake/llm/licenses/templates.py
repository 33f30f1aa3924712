"""Templates for the published text and short notices of common licenses."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class Template:
    """A license text or notice of at least three words.

    ``min_coverage`` is the fraction of its words that must align for a match.
    """

    license: str
    category: str
    text: str
    min_coverage: float = 0.8


_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
_BSD_2 = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = f"""{_BSD_2}
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_templates(
    spdx_id: str, category: str, body: str | None, *notices: str
) -> list[Template]:
    """Build the templates for a license. Notices are short, so they require full coverage."""
    notices = (*notices, f"SPDX-License-Identifier: {spdx_id}")
    bodies = [Template(spdx_id, category, body)] if body else []
    return bodies + [
        Template(spdx_id, category, notice, min_coverage=1.0) for notice in notices
    ]


def standard_templates() -> list[Template]:
    """Return the templates for common licenses, named by SPDX identifier."""
    templates = [
        *_build_templates("MIT", "permissive", _MIT, "the MIT License"),
        *_build_templates("ISC", "permissive", _ISC, "the ISC License"),
        *_build_templates("BSD-2-Clause", "permissive", _BSD_2, "BSD 2-Clause License"),
        *_build_templates("BSD-3-Clause", "permissive", _BSD_3, "BSD 3-Clause License"),
        *_build_templates(
            "Apache-2.0", "permissive", _APACHE, "Apache License, Version 2.0"
        ),
        *_build_templates(
            "MPL-2.0", "copyleft", _MOZILLA, "Mozilla Public License 2.0"
        ),
        *_build_templates("Unlicense", "public_domain", _UNLICENSE),
        *_build_templates("CC0-1.0", "public_domain", None, "CC0 1.0"),
        Template(
            "all-rights-reserved",
            "proprietary",
            "All rights reserved",
            min_coverage=1.0,
        ),
    ]
    for spdx_id, name, version in _GNU_LICENSES:
        body = _GNU.format(name=name, version=version)
        notices = f"{name}, version {version}", f"{name} v{version}"
        templates += _build_templates(spdx_id, "copyleft", body, *notices)
    for code, name, category in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            notices = f"CC {code} {version}", f"Creative Commons {name} {version}"
            templates += _build_templates(
                f"CC-{code}-{version}", category, None, *notices
            )
    return templates
