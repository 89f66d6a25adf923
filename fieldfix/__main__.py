from fieldfix.cli import main

raise SystemExit(main())
