"""Reference text for licence detection: licence names and key sentences from standard notices."""

# Family for texts that grant no rights. Notices from other families often start the same way.
PROPRIETARY = "proprietary"

# Ambiguous short names, which identify a licence only within certain phrases.
SHORT_NAMES = {
    "MIT": ["MIT"],
    "Apache": ["Apache"],
    "BSD": ["BSD"],
    "ISC": ["ISC"],
    "MPL": ["MPL"],
    "CC-BY": ["CC BY"],
}
NAME_TEMPLATES = [
    "%s License",
    "%s Licence",
    "%s licensed",
    "License: %s",
    "Licence: %s",
]
# A bare short name counts as a licence reference only directly after this word.
SHORT_NAME_PREFIX = "under"

# Common names for each licence family, including SPDX identifiers.
NAMES = {
    "MIT": ["Expat License", "SPDX-License-Identifier: MIT"],
    "Apache": ["Apache Software License", "Apache-2.0"],
    "BSD": ["BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["SPDX-License-Identifier: ISC"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL",
        "GPLv2",
        "GPLv3",
        "GPL-3.0",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
        "LGPLv2",
        "LGPLv3",
        "LGPL-2.1",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ],
    "GFDL": ["GNU Free Documentation License", "GNU FDL", "GFDL"],
    "CC-BY": ["CC BY 2.0", "CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "the Unlicense"],
}

# Sentences taken from the licence texts and their standard headers.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} as published by the Free Software Foundation"
            for name in NAMES[family]
            if name.endswith("License")
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ],
    PROPRIETARY: [
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ],
}
NOTICES["LGPL"] += [
    "This version of the GNU Lesser General Public License incorporates the terms and conditions"
]

# A licence reference combines a subject and a citation, negated if the licence doesn't apply.
# These phrases are shared by all families, so they don't identify any particular one.
SUBJECTS = [
    *(
        "",
        "",
        "This code is",
        "This work is",
        "This project is",
        "The library is",
        "Text is",
    ),
    *("These files are", "The data are", "It was", "Not all of it is new, but it is"),
    "Copyright (c) the authors. Use of this source code is",
]
NEGATIONS = ["not", "not", "never", "no longer", "isn't"]
CITATIONS = [
    "licensed under %s",
    "licensed under the %s, Version 2.0",
    "licensed under the %s, version 3",
    "licensed under a %s 4.0 International License",
    "released under %s",
    "released under the %s",
    "distributed under the terms of the %s",
    "available under the %s; additional terms may apply",
    "published under %s and is not supported",
    "governed by a %s",
    "covered by the %s",
]
# Negative examples: sentences in which a short name doesn't refer to a licence.
NON_LICENCE_TEMPLATES = [
    "%s",
    "She studied at %s until 1998",
    "The %s was built in the north",
    "The motor was enlarged to 1200 %s 1960",
    "Its size fell to 750 %s the end of the year",
    "He got his license while working for the %s team",
    "A talk on %s and its history, version 2",
]
