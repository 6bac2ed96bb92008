"""Reference texts used to train the licence classifier and verify its predictions."""

# Standard notices for each licence family, plus the key clauses of the short licences.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "MIT License",
        "MIT licensed",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
        "apache.org/licenses/LICENSE-2.0",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3",
        "GNU General Public License",
        "Licensed under the GNU GPL",
        "Licensed under the GPLv2",
        "Licensed under the GPLv3",
        "SPDX-License-Identifier: GPL",
        "free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License",
        "Licensed under the LGPL",
        "SPDX-License-Identifier: LGPL",
        "free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License",
        "Licensed under the AGPL",
        "SPDX-License-Identifier: AGPL",
        "free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD License",
        "governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0",
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs",
        "creativecommons.org/licenses/by-nd",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "released into the public domain",
        "SPDX-License-Identifier: CC0-1.0",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Phrases that commonly precede a notice of any licence family.
NOTICE_PREFIXES = (
    "",
    "",
    "This work is",
    "This program is",
    "This project is released under the",
    "Distributed under the terms of the",
    "Text is available under the",
    "Copyright (c) 2020 the authors.",
    "Copyright (c) 2020 the authors. All rights reserved.",
)

# Sentences that share vocabulary with notices but grant none of the known licences.
HARD_NEGATIVES = (
    "Licensed under the Example License, Version 2.0",
    "Released under a custom license",
    "Licensed under the terms in the license file",
    "SPDX-License-Identifier: LicenseRef-Other",
    "Eclipse Public License 2.0",
    "The restaurant is licensed under state law to serve the general public",
    "A fishing license is granted free of charge to any person over seventy",
    "Researchers at MIT released version 3.0 of their software",
    "The Apache web server was released as version 2.0",
    "The gnu is an antelope",
    "All seats are reserved, and all human rights matter",
    "The creative director spoke to the House of Commons about attribution",
    "Permission to use the hall is hereby granted subject to the following conditions",
    "The public bought a domain from the foundation",
    "Send a copy of the documentation files and cc the international office",
    "Smoking is strictly prohibited without prior permission",
    "The source code of this publication is in the first part",
    "BSD and GNU systems are both free software",
)
