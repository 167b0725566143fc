"""Licence names and notice text, used as classifier training data and as templates to confirm predictions."""

# Licence names and identifiers, by family.
NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPL v3",
        "AGPLv3 license",
    ),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ),
    "artistic": ("Artistic License 2.0", "Perl Artistic License", "Artistic-2.0"),
    "boost": (
        "Boost Software License, Version 1.0",
        "Boost Software License",
        "BSL-1.0",
    ),
    "bsd": (
        "BSD License",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-Clause BSD License",
    ),
    "cc-by": (
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "CC BY-ND",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
        "CC BY-SA",
    ),
    "epl": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "gfdl": ("GNU Free Documentation License", "GNU FDL", "GFDL-1.3"),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPL v2",
        "GPL v3",
        "GPLv3 license",
    ),
    "isc": ("ISC License",),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "mit": ("MIT License", "MIT-style license", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL-1.1", "MPL-2.0"),
    "public-domain": (
        "CC0 1.0",
        "CC0 license",
        "Creative Commons Zero",
        "The Unlicense",
    ),
    "zlib": ("zlib License",),
}

# Sentences from standard notices and licence texts, by family.
NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "artistic": (
        "You can redistribute it and/or modify it under the same terms as Perl itself.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT.",
        "License: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
}

# Format strings for stating that a named licence applies.
PHRASINGS = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {} International License.",
    "This project is licensed under the {} - see the LICENSE file for details.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
)

# Optional version suffixes for a licence name.
VERSIONS = (
    "",
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    ", version 2",
    ", version 3",
    " or later",
)

# Synthetic licence names that belong to no known family.
OTHER_NAMES = (
    "Example Community License",
    "Acme Public License",
    "Open Widget License, Version 1.0",
    "End User License Agreement",
    "Harbor Research Software License",
    "general terms of our commercial license",
)

# Synthetic sentences that share vocabulary with the notices but do not grant a licence.
HARD_NEGATIVES = (
    "She studied at MIT and got her driving license in the same year.",
    "The Apache web server answers on port 80 unless version 2.0 is configured otherwise.",
    "A public house needs a license from the general council.",
    "All seats are reserved, and the rights of passengers are listed at the door.",
    "The gnu is a large antelope, well known to the general public.",
    "Creative people met on the commons to discuss the attribution of the painting.",
    "Please cc me by Friday on version 4.0 of the report.",
    "The kernel was derived from BSD and runs free software.",
    "Permission to land was granted without fee to any person on board.",
    "The library is free of charge and you can use it for any purpose.",
    "The domain is public, but the source code is not distributed with this file.",
    "Mozilla and Eclipse published a new version of the software.",
    "Copyright law protects the work of the author in any form.",
    "The license was revoked under the terms of the agreement.",
)
