from forgepulse.cli import main

main()
