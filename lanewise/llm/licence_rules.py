"""Known licence sentences and the matching rules used by the licence scan."""

from __future__ import annotations

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenceRule(NamedTuple):
    """Matches a licence when the named sentences occur in order, within the allowed gap."""

    name: str
    licence: str
    category: str
    sentences: tuple[str, ...]


def _gnu_licences() -> dict[str, tuple[str, str, str]]:
    """Return the short name, full name and version of each GNU licence."""
    families = {
        "AGPL": ("GNU Affero General Public License", ("3.0",)),
        "GPL": ("GNU General Public License", ("2.0", "3.0")),
        "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
        "GFDL": ("GNU Free Documentation License", ("1.3",)),
    }
    return {
        f"{short_name}-{version}": (short_name, full_name, version)
        for short_name, (full_name, versions) in families.items()
        for version in versions
    }


def _creative_commons_licences() -> dict[str, tuple[str, ...]]:
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    categories = {"BY-SA": COPYLEFT, "BY": PERMISSIVE}
    return {
        f"CC-{code}-{version}": (
            categories.get(code, RESTRICTED),
            f"Creative Commons {' '.join(terms[term] for term in code.split('-'))} {version}",
        )
        for code in ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
        for version in ("2.0", "3.0", "4.0")
    }


# Maps each SPDX identifier to its category and the aliases used in notices, strictest first.
LICENCES = {
    **{
        licence: (COPYLEFT, f"GNU {short_name} {version}", f"{full_name} {version}")
        for licence, (short_name, full_name, version) in _gnu_licences().items()
    },
    **_creative_commons_licences(),
    "EPL-2.0": (COPYLEFT, "Eclipse Public License 2.0"),
    "MPL-2.0": (COPYLEFT, "Mozilla Public License 2.0"),
    "Apache-2.0": (PERMISSIVE, "Apache Software License 2.0"),
    "BSD-3-Clause": (PERMISSIVE, "3-Clause BSD", "New BSD"),
    "BSD-2-Clause": (PERMISSIVE, "2-Clause BSD", "Simplified BSD"),
    "BSL-1.0": (PERMISSIVE, "Boost Software License 1.0"),
    "ISC": (PERMISSIVE,),
    "MIT": (PERMISSIVE, "Expat"),
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0", "Creative Commons Zero"),
    "Unlicense": (PUBLIC_DOMAIN,),
}

# The variants of each sentence, as they appear in the licence texts and standard headers.
SENTENCES = {
    "apache-grant": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    "apache-copy": ("You may obtain a copy of the License at",),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    "bsd-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    "gnu-warranty": (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        "PARTICULAR PURPOSE.",
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "mpl-grant": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "unlicense-grant": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "dedication": (
        "This work is in the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "reservation": ("All rights reserved.",),
    **{
        f"{licence}-grant": tuple(
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {full_name} as published by the Free Software Foundation, {version_clause}."
            for version_clause in (
                f"version {version}",
                f"either version {version} of the License, or (at your option) any later version",
            )
        )
        for licence, (_, full_name, version) in _gnu_licences().items()
    },
    **{
        f"{licence}-notice": tuple(
            f"Licensed under {name}." for name in (licence, *aliases)
        )
        for licence, (_, *aliases) in LICENCES.items()
    },
}

# Rules in priority order: full texts and headers, then one-sentence notices from the strictest
# category down. "All rights reserved" comes last because many open licences also begin with it.
RULES = (
    *(
        LicenceRule(
            f"{licence} header", licence, COPYLEFT, (f"{licence}-grant", "gnu-warranty")
        )
        for licence in _gnu_licences()
    ),
    LicenceRule("MPL-2.0 header", "MPL-2.0", COPYLEFT, ("mpl-grant",)),
    LicenceRule(
        "Apache-2.0 header", "Apache-2.0", PERMISSIVE, ("apache-grant", "apache-copy")
    ),
    LicenceRule(
        "BSD-3-Clause text",
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    LicenceRule(
        "BSD-2-Clause text",
        "BSD-2-Clause",
        PERMISSIVE,
        ("bsd-grant", "bsd-source", "bsd-binary"),
    ),
    LicenceRule("ISC text", "ISC", PERMISSIVE, ("isc-grant",)),
    LicenceRule("MIT text", "MIT", PERMISSIVE, ("mit-grant", "mit-condition")),
    LicenceRule("Unlicense text", "Unlicense", PUBLIC_DOMAIN, ("unlicense-grant",)),
    *(
        LicenceRule(f"{gnu} grant", gnu, COPYLEFT, (f"{gnu}-grant",))
        for gnu in _gnu_licences()
    ),
    LicenceRule("Apache-2.0 grant", "Apache-2.0", PERMISSIVE, ("apache-grant",)),
    *(
        LicenceRule(f"{licence} notice", licence, category, (f"{licence}-notice",))
        for target_category in (RESTRICTED, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN)
        for licence, (category, *_) in LICENCES.items()
        if category == target_category
    ),
    LicenceRule(
        "dedication", "LicenseRef-Public-Domain", PUBLIC_DOMAIN, ("dedication",)
    ),
    LicenceRule(
        "reservation", "LicenseRef-All-Rights-Reserved", RESTRICTED, ("reservation",)
    ),
)
