from smelthouse.cli import main

raise SystemExit(main())
