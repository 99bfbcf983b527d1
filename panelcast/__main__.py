from panelcast.cli import main

main()
