from filefeed.cli import main

raise SystemExit(main())
